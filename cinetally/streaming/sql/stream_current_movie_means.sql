WITH votes AS (
    SELECT movie_id, rating
    FROM logged
    WHERE user_id IS NOT NULL AND isfinite(rating) AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
)
SELECT movie_id, count(*) AS num_raters, avg(rating) AS avg_rating, max(rating) AS max_rating FROM votes GROUP BY ALL
