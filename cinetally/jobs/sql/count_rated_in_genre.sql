SELECT count(*) AS num_movies
FROM listed
WHERE contains(genres, 'Comedy') AND movie_id IN (SELECT movie_id FROM logged WHERE rating >= 3 OR isnan(rating))
