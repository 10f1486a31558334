WITH used AS (
    SELECT movie_id, rating, rated_at::DATE AS rating_date FROM dated WHERE movie_id IS NOT NULL AND isfinite(rating)
), busy AS (
    SELECT movie_id, rating_date, count(*) AS num_ratings, avg(rating) AS avg_rating
    FROM used
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT busy.*, count(used.rating) AS prior_ratings, avg(used.rating) AS prior_mean
FROM busy
LEFT JOIN used ON used.movie_id = busy.movie_id AND busy.rating_date - used.rating_date BETWEEN 1 AND 30
GROUP BY busy.movie_id, busy.rating_date, num_ratings, avg_rating
HAVING 3 * num_ratings >= prior_ratings
