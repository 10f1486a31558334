WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM likes
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_fans,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n
    HAVING count(*) >= 3
)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INT AS place,
       other_movie_id, common_fans, similarity
FROM pairs
QUALIFY place <= 10
