WITH leaders AS (
    SELECT movie_id, count(*) AS n FROM logged GROUP BY ALL ORDER BY n DESC, movie_id LIMIT 25
), december AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM logged WHERE month(rated_at) = 12 GROUP BY ALL
), december_leaders AS (
    SELECT * FROM december ORDER BY n DESC, movie_id LIMIT 10
)
SELECT 'mostRatedMovies' AS report, title AS line FROM leaders JOIN listed USING (movie_id)
UNION ALL
SELECT 'comedies', count(*) || ' comedies were rated with 3 or more points.'
FROM listed
WHERE contains(genres, 'Comedy') AND movie_id IN (SELECT movie_id FROM logged WHERE rating >= 3 OR isnan(rating))
UNION ALL (
    SELECT 'romances', title
    FROM december JOIN listed USING (movie_id)
    WHERE contains(genres, 'Romance')
    ORDER BY mean DESC, movie_id, title
    LIMIT 10
)
UNION ALL (
    SELECT 'mostRatedDecem', title
    FROM december_leaders JOIN listed USING (movie_id)
    ORDER BY n DESC, movie_id, title
    LIMIT 10
)
