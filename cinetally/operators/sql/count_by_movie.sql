SELECT movie_id, count(*) AS num_ratings FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL
