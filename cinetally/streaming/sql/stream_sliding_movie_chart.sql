WITH counts AS (
    SELECT window_start, movie_id, count(*) AS num_ratings
    FROM (SELECT movie_id, date_trunc('week', rated_at)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM logged)
    WHERE window_start IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY num_ratings DESC, movie_id))::INT AS place,
       movie_id, num_ratings
FROM counts
QUALIFY place <= 10
