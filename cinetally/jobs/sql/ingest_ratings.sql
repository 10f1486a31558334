SELECT movie_id, rating, ts, month(rated_at)::INT AS month FROM logged
