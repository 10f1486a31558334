SELECT movie_id, title, rating
FROM movies JOIN ratings USING (movie_id)
WHERE rating >= 3 AND NOT isnan(rating)
