WITH counts AS (
    SELECT movie_id, count(*) FILTER (is_entry) AS num_entries, count(*) FILTER (NOT is_entry) AS num_ratings
    FROM (SELECT movie_id, true AS is_entry FROM movies UNION ALL SELECT movie_id, false FROM ratings)
    WHERE movie_id IS NOT NULL
    GROUP BY ALL
)
SELECT movie_id,
       CASE WHEN num_entries = 0 THEN 'unlisted' WHEN num_ratings = 0 THEN 'unrated' ELSE 'listed_again' END AS finding,
       num_entries, num_ratings
FROM counts
WHERE num_entries <> 1 OR num_ratings = 0
