SELECT movie_id, title, genres, avg_rating
FROM movies
JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY ALL) USING (movie_id)
ORDER BY avg_rating DESC NULLS LAST, movie_id, title NULLS FIRST, genres NULLS FIRST
