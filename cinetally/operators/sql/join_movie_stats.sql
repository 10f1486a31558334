SELECT movie_id, title, genres, num_ratings
FROM movies
JOIN (SELECT movie_id, count(*) AS num_ratings FROM ratings GROUP BY ALL) USING (movie_id)
