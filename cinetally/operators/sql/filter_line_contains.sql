SELECT line_id, movie_id, title FROM movie_pairs WHERE contains(line, 'Comedy')
