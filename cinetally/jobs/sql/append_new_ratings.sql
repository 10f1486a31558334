WITH added AS (
    SELECT user_id, movie_id, rating, ts, rated_at FROM logged
    EXCEPT
    SELECT user_id, movie_id, rating, ts, rated_at FROM timed
)
SELECT coalesce(strftime(rated_at, '%Y-%m'), 'undated') AS period,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after
FROM (SELECT rated_at, false AS is_new FROM timed UNION ALL SELECT rated_at, true FROM added)
GROUP BY ALL
