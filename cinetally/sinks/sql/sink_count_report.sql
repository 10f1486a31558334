SELECT count(*) || ' comedies were rated with 3 or more points.' AS line
FROM movies
WHERE contains(genres, 'Comedy')
  AND movie_id IN (SELECT movie_id FROM ratings WHERE rating >= 3 OR isnan(rating))
