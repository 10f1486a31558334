WITH leaders AS (
    SELECT movie_id, count(*) AS n FROM rating_pairs GROUP BY ALL ORDER BY n DESC, movie_id LIMIT 25
), december AS (
    SELECT movie_id, avg(rating)::FLOAT AS mean FROM logged WHERE month(rated_at) = 12 GROUP BY ALL
)
SELECT 'comedies' AS report, count(DISTINCT movie_id) || ' comedies were rated with 3 or more points.' AS line
FROM movie_pairs
WHERE contains(movie_pairs.line, 'Comedy')
  AND movie_id IN (SELECT movie_id FROM rating_pairs WHERE rating >= 3 AND NOT isnan(rating))
UNION ALL (
    SELECT 'mostRatedMovies', concat('(', movie_id, ',(', n, ',', title, '))')
    FROM leaders JOIN movie_pairs USING (movie_id)
    ORDER BY n DESC, movie_id, title
    LIMIT 25
)
UNION ALL (
    SELECT 'romances', concat('(', title, ',', replace(replace(mean::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity'), ')')
    FROM december JOIN movie_pairs USING (movie_id)
    WHERE contains(line, 'Romance')
    ORDER BY mean DESC, movie_id, title
    LIMIT 10
)
