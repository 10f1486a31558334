SELECT movie_id, avg(rating)::FLOAT AS avg_rating FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL
