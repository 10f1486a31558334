SELECT movie_id, avg(rating) AS avg_rating FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL
