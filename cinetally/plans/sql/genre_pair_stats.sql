SELECT a.genre AS genre_a, b.genre AS genre_b,
       count(DISTINCT a.movie_id) AS num_movies, count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM movie_genres a
JOIN movie_genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
LEFT JOIN (SELECT * FROM ratings WHERE isfinite(rating)) votes ON votes.movie_id = a.movie_id
GROUP BY ALL
