WITH december AS (
    SELECT movie_id, avg(rating)::FLOAT AS avg_rating FROM logged WHERE month(rated_at) = 12 GROUP BY ALL
)
SELECT title, avg_rating
FROM december JOIN movie_pairs USING (movie_id)
WHERE contains(line, 'Romance')
ORDER BY avg_rating DESC, movie_id, title
LIMIT 10
