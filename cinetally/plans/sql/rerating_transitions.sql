WITH steps AS (
    SELECT lag(rating) OVER history AS old_rating, rating AS new_rating, ts - lag(ts) OVER history AS gap
    FROM (SELECT DISTINCT * FROM dated WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))
    WINDOW history AS (PARTITION BY user_id, movie_id ORDER BY ts, rating)
)
SELECT old_rating, new_rating, count(*) AS num_transitions, avg(gap) AS avg_gap_seconds
FROM steps
WHERE old_rating IS NOT NULL
GROUP BY ALL
