WITH on_ratings AS (
    SELECT count(*) AS checked,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (movie_id IS NULL) AS null_movie,
           (SELECT count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)) AS unlisted_movie,
           count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
           count(*) FILTER (NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
           count(*) FILTER (rated_at IS NULL) AS undated,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rating
    FROM timed
), on_movies AS (
    SELECT count(*) AS checked,
           count(*) - count(DISTINCT movie_id) AS bad_catalogue_id,
           count(*) FILTER (coalesce(title, '') = '') AS missing_title,
           count(*) FILTER (coalesce(genres, '') = '') AS missing_genres
    FROM movies
)
SELECT check_name, checked, failed FROM on_ratings UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE checked)))
UNION ALL
SELECT check_name, checked, failed FROM on_movies UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE checked)))
