WITH releases AS (
    SELECT movie_id, min(TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT)) AS released
    FROM movies
    GROUP BY ALL
)
SELECT released // 10 * 10 AS release_decade, (year(rated_at) - released)::INT AS age_years,
       count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies, avg(rating) AS avg_rating
FROM dated JOIN releases USING (movie_id)
WHERE isfinite(rating) AND released IS NOT NULL
GROUP BY ALL
