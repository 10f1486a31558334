WITH used AS (
    SELECT movie_id, rating, year(rated_at)::INT AS year, month(rated_at)::INT AS month
    FROM dated
    WHERE movie_id IS NOT NULL AND isfinite(rating)
), counted AS (
    SELECT genre, used.* FROM used JOIN movie_genres USING (movie_id)
    UNION ALL
    SELECT NULL, * FROM used
)
SELECT genre, year, month, count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies, avg(rating) AS avg_rating
FROM counted
GROUP BY genre, CUBE (year, month)
