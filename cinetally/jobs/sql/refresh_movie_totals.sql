SELECT movie_id,
       coalesce(month(rated_at), 0)::INT AS month,
       count(*) AS num_ratings,
       count(*) FILTER (isfinite(rating)) AS num_finite,
       sum(rating) FILTER (isfinite(rating)) AS rating_sum,
       max(rating) FILTER (isfinite(rating)) AS max_rating
FROM (SELECT movie_id, rating, rated_at FROM timed UNION ALL SELECT movie_id, rating, rated_at FROM logged)
WHERE movie_id IS NOT NULL
GROUP BY ALL
