WITH ranked AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, movie_id))::INT AS place, movie_id, count(*) AS num_ratings
    FROM logged
    GROUP BY movie_id
)
SELECT place, movie_id, min(title) AS title, num_ratings
FROM ranked JOIN movies USING (movie_id)
WHERE place <= 25
GROUP BY ALL
