SELECT movie_id, title, genres FROM movies WHERE contains(genres, 'Comedy')
