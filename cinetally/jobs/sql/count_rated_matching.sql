SELECT count(DISTINCT movie_id) AS num_movies
FROM movie_pairs
WHERE contains(line, 'Comedy')
  AND movie_id IN (SELECT movie_id FROM rating_pairs WHERE rating >= 3 AND NOT isnan(rating))
