SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_raters,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
            THEN round(corr(a.score, b.score), 9) END AS correlation
FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id
HAVING count(*) >= 10
