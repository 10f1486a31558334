WITH stats AS (
    SELECT genre, month(rated_at)::INT AS month, movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
    FROM dated JOIN movie_genres USING (movie_id)
    WHERE isfinite(rating)
    GROUP BY ALL
)
SELECT genre, month,
       (row_number() OVER (PARTITION BY genre, month ORDER BY avg_rating DESC, movie_id))::INT AS place,
       movie_id, num_ratings, avg_rating
FROM stats
QUALIFY place <= 10
