SELECT DISTINCT user_id, movie_id, rating, ts FROM logged
