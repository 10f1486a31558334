SELECT (row_number() OVER (ORDER BY avg(rating) DESC, movie_id))::INT AS place,
       movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM logged
WHERE isfinite(rating) AND month(rated_at) = 12
  AND movie_id IN (SELECT movie_id FROM movies WHERE contains(genres, 'Romance'))
GROUP BY movie_id
QUALIFY place <= 10
