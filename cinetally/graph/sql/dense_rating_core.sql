WITH RECURSIVE peeled AS (
    SELECT 0 AS step, user_id, movie_id,
           least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id)) AS weakest
    FROM user_movies
    UNION ALL
    SELECT step + 1, user_id, movie_id,
           least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id))
    FROM (SELECT * FROM peeled QUALIFY min(weakest) OVER () < 10)
    WHERE weakest >= 10
), core AS (
    SELECT * FROM peeled QUALIFY min(weakest) OVER (PARTITION BY step) >= 10
)
SELECT 'user' AS kind, user_id AS member_id, count(*) AS degree FROM core GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*) FROM core GROUP BY movie_id
