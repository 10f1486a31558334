WITH used AS (
    SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating)
), stats AS (
    SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating,
           (sum(rating) + 25 * (SELECT avg(rating) FROM used)) / (count(*) + 25) AS score
    FROM used
    GROUP BY movie_id
)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id))::INT AS place,
       movie_id, num_ratings, avg_rating, score
FROM stats JOIN movie_genres USING (movie_id)
QUALIFY place <= 25
