SELECT movie_id, title FROM movie_pairs
