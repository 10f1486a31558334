WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM dated
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM gaps
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS num_ratings,
       count(DISTINCT movie_id) AS num_movies, avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM numbered
GROUP BY user_id, sitting
