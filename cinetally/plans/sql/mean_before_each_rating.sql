SELECT user_id, movie_id, rating, ts,
       count(*) OVER earlier AS earlier_ratings,
       avg(rating) OVER earlier AS earlier_mean
FROM dated
WHERE movie_id IS NOT NULL AND isfinite(rating)
WINDOW earlier AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
