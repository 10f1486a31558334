WITH december AS (
    SELECT movie_id, avg(rating) AS avg_rating FROM logged WHERE month(rated_at) = 12 GROUP BY ALL
)
SELECT movie_id, title, genres, avg_rating
FROM december JOIN listed USING (movie_id)
WHERE contains(genres, 'Romance')
ORDER BY avg_rating DESC, movie_id, title, genres
LIMIT 10
