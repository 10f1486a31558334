WITH RECURSIVE audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM user_movies
), links AS MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS neighbour
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n
    HAVING count(*) >= 3 AND 10 * count(*) >= a.n + b.n - count(*)
), reached AS (
    SELECT movie_id, movie_id AS origin FROM user_movies
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (movie_id) WHERE origin < neighbour
)
SELECT movie_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY movie_id
