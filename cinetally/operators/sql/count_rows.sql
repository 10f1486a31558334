SELECT count(*) AS num_movies FROM movies SEMI JOIN ratings USING (movie_id)
