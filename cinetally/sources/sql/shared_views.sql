-- Views that the other statements build on.
WITH rating_fields AS (
    -- A field is null when the line has only empty fields from there on.
    SELECT line_id, file_date, line,
           CASE WHEN array_to_string(f[1:], '') <> '' THEN f[1] END AS user_text,
           CASE WHEN array_to_string(f[2:], '') <> '' THEN f[2] END AS movie_text,
           CASE WHEN array_to_string(f[3:], '') <> '' THEN f[3] END AS rating_text,
           CASE WHEN array_to_string(f[4:], '') <> '' THEN f[4] END AS ts_text
    FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)
), parsed_ratings AS (
    SELECT *,
           CASE WHEN regexp_full_match(user_text, '[+-]?[0-9]+') THEN TRY_CAST(user_text AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(movie_text, '[+-]?[0-9]+') THEN TRY_CAST(movie_text AS BIGINT) END AS movie_id,
           CASE WHEN regexp_full_match(rating_text,
                                       ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')
                THEN TRY_CAST(rating_text AS FLOAT) END AS rating,
           CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts
    FROM rating_fields
), rating_pairs AS (
    SELECT line_id, file_date, user_id, movie_id, rating, ts,
           CASE WHEN ts <> 0 AND ts BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(ts * 1000000) END AS rated_at
    FROM parsed_ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL
), logged AS (
    SELECT * FROM rating_pairs WHERE ts IS NOT NULL
), parsed_movies AS (
    SELECT line_id, line,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
           CASE WHEN array_to_string(f[2:], '') <> '' THEN f[2] END AS title,
           CASE WHEN array_to_string(f[3:], '') <> '' THEN f[3] END AS genres
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines)
), movie_pairs AS (
    SELECT * FROM parsed_movies WHERE movie_id IS NOT NULL AND title IS NOT NULL
), listed AS (
    SELECT * FROM movie_pairs WHERE genres IS NOT NULL
), timed AS (
    SELECT *,
           CASE WHEN ts <> 0 AND ts BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(ts * 1000000) END AS rated_at
    FROM ratings
), dated AS (
    SELECT * FROM timed WHERE rated_at IS NOT NULL
), user_movies AS (
    SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), likes AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 3
), scores AS (
    SELECT user_id, movie_id, avg(rating) AS score
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
), movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE movie_id IS NOT NULL AND genre <> ''
)
