SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating >= 3 AND NOT isnan(rating)
