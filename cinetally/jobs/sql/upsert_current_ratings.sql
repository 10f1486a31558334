WITH votes AS (
    SELECT user_id, movie_id, rating, ts, rated_at, true AS is_stored FROM timed
    UNION ALL
    SELECT user_id, movie_id, rating, ts, rated_at, false FROM logged
)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN is_stored THEN 'unchanged'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM votes
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, is_stored DESC) = 1
