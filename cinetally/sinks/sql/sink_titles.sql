SELECT regexp_replace(coalesce(title, ''), '[\r\n]+', ' ', 'g') AS line FROM movies SEMI JOIN ratings USING (movie_id)
