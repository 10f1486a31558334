WITH leaders AS (
    SELECT movie_id, count(*) AS num_ratings FROM logged GROUP BY ALL ORDER BY num_ratings DESC, movie_id LIMIT 25
)
SELECT movie_id, title, genres, num_ratings FROM leaders JOIN listed USING (movie_id)
