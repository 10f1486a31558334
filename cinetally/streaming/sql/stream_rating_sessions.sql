WITH gaps AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM logged
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM gaps
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS num_ratings
FROM numbered
GROUP BY user_id, sitting
