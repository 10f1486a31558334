SELECT user_id, movie_id, rating, ts, 12 AS month FROM dated WHERE month(rated_at) = 12
