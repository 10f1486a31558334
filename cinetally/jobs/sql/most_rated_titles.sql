WITH leaders AS (
    SELECT movie_id, count(*) AS num_ratings FROM rating_pairs GROUP BY ALL ORDER BY num_ratings DESC, movie_id LIMIT 25
)
SELECT movie_id, num_ratings, title
FROM leaders JOIN movie_pairs USING (movie_id)
ORDER BY num_ratings DESC, movie_id, title
LIMIT 25
