WITH stats AS (
    SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
    FROM ratings
    WHERE movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (ORDER BY num_ratings DESC, movie_id) AS count_place,
       row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS mean_place,
       sum(num_ratings) OVER (ORDER BY num_ratings DESC, movie_id) / sum(num_ratings) OVER () AS cumulative_share
FROM stats
