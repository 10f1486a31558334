SELECT movie_id, rating FROM rating_pairs
