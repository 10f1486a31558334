WITH leaders AS (
    SELECT movie_id, count(*) AS num_ratings
    FROM logged
    WHERE month(rated_at) = 12
    GROUP BY ALL
    ORDER BY num_ratings DESC, movie_id
    LIMIT 10
)
SELECT movie_id, title, genres, num_ratings
FROM leaders JOIN listed USING (movie_id)
ORDER BY num_ratings DESC, movie_id, title, genres
LIMIT 10
