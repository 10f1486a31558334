WITH leaders AS (
    SELECT movie_id, count(*) AS num_ratings
    FROM ratings
    WHERE movie_id IS NOT NULL
    GROUP BY ALL
    ORDER BY num_ratings DESC, movie_id
    LIMIT 25
)
SELECT concat('(', movie_id, ',(', num_ratings, ',', regexp_replace(coalesce(title, ''), '[\r\n]+', ' ', 'g'), '))') AS line
FROM leaders JOIN movies USING (movie_id)
ORDER BY num_ratings DESC, movie_id, title NULLS FIRST
LIMIT 25
