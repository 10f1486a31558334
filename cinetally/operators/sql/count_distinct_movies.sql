SELECT count(DISTINCT movie_id) AS num_movies FROM ratings
