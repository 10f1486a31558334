WITH keyed AS (
    SELECT DISTINCT movie_id,
           trim(regexp_replace(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               ' +', ' ', 'g'), ' ') AS title_key
    FROM movies
    WHERE movie_id IS NOT NULL
)
SELECT title_key, list_sort(list(DISTINCT keyed.movie_id)) AS movie_ids, count(ratings.movie_id) AS num_ratings
FROM keyed LEFT JOIN ratings ON ratings.movie_id = keyed.movie_id
WHERE title_key <> ''
GROUP BY title_key
HAVING count(DISTINCT keyed.movie_id) > 1
