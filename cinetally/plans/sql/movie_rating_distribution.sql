WITH sorted AS (
    SELECT movie_id, count(*) AS num_ratings, list(rating ORDER BY rating) AS votes, stddev_pop(rating) AS spread
    FROM ratings
    WHERE movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
)
SELECT movie_id,
       num_ratings,
       [len([vote FOR vote IN votes IF vote = halves / 2]) FOR halves IN range(1, 11)] AS histogram,
       votes[ceil(0.25 * num_ratings)::BIGINT] AS q1,
       votes[ceil(0.5 * num_ratings)::BIGINT] AS median_rating,
       votes[ceil(0.75 * num_ratings)::BIGINT] AS q3,
       spread
FROM sorted
