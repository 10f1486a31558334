SELECT user_id, movie_id, rating, ts, rated_at::DATE AS rating_date FROM timed
