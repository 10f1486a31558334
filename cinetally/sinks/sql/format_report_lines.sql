SELECT concat('(', movie_id, ',(', num_ratings, ',', regexp_replace(coalesce(title, ''), '[\r\n]+', ' ', 'g'), '))') AS line
FROM movies
JOIN (SELECT movie_id, count(*) AS num_ratings FROM ratings GROUP BY ALL) USING (movie_id)
