SELECT user_id, movie_id, rating, ts, rated_at FROM timed
