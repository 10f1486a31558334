SELECT title, avg_rating
FROM movies
JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY ALL) USING (movie_id)
