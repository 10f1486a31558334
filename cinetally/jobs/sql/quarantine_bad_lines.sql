WITH validated AS (
    SELECT 'rating_lines' AS input_name, line_id, line,
           CASE WHEN ts_text IS NULL THEN 'missing_field'
                WHEN movie_id IS NULL THEN 'bad_movie_id'
                WHEN rating IS NULL THEN 'bad_rating'
                WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM parsed_ratings
    UNION ALL
    SELECT 'movie_lines', line_id, line,
           CASE WHEN genres IS NULL THEN 'missing_field' WHEN movie_id IS NULL THEN 'bad_movie_id' END
    FROM parsed_movies
)
SELECT * FROM validated WHERE reason IS NOT NULL
