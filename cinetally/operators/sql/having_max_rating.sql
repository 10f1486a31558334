SELECT movie_id, max(rating) AS max_rating
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
HAVING max(rating) >= 3
