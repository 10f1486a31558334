SELECT movie_id, file_date, line_id, rating
FROM logged
WHERE rating >= 3 AND NOT isnan(rating) AND movie_id IN (SELECT movie_id FROM movies WHERE contains(genres, 'Comedy'))
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_date, line_id) = 1
