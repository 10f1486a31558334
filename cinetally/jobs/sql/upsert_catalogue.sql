WITH held AS (
    SELECT * FROM movies
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1
), offered AS (
    SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)
SELECT movie_id,
       coalesce(offered.title, held.title) AS title,
       coalesce(offered.genres, held.genres) AS genres,
       CASE WHEN held.movie_id IS NULL THEN 'inserted'
            WHEN offered.movie_id IS NULL THEN 'kept'
            WHEN offered.title = held.title AND offered.genres = held.genres THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM held FULL JOIN offered USING (movie_id)
