SELECT line_id, user_text, movie_text, rating_text, ts_text FROM rating_fields
