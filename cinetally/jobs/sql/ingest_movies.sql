SELECT movie_id, title, genres FROM listed
