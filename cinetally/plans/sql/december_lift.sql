WITH used AS (
    SELECT movie_id, rating, month(rated_at) = 12 AS in_december
    FROM dated
    WHERE movie_id IS NOT NULL AND isfinite(rating)
)
SELECT movie_id,
       count(*) FILTER (in_december) AS december_ratings,
       avg(rating) FILTER (in_december) AS december_mean,
       count(*) FILTER (NOT in_december) AS other_ratings,
       avg(rating) FILTER (NOT in_december) AS other_mean,
       avg(in_december::INT) / (SELECT avg(in_december::INT) FROM used) AS lift
FROM used
GROUP BY movie_id
HAVING bool_or(in_december)
