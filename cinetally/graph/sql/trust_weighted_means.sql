WITH RECURSIVE means AS (
    SELECT 1 AS iteration, movie_id, count(*) AS num_raters, avg(score) AS trusted_mean FROM scores GROUP BY movie_id
    UNION ALL
    SELECT iteration + 1, movie_id, count(*), sum(trust * score) / sum(trust)
    FROM (
        SELECT iteration, user_id, count(*) / (2 + sum((score - trusted_mean) ** 2)) AS trust
        FROM scores JOIN means USING (movie_id)
        WHERE iteration < 10
        GROUP BY iteration, user_id
    )
    JOIN scores USING (user_id)
    GROUP BY iteration, movie_id
)
SELECT movie_id, num_raters, trusted_mean FROM means WHERE iteration = 10
