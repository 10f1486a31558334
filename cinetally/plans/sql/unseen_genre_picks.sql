WITH favourites AS (
    SELECT user_id, first(genre ORDER BY n DESC, genre) AS genre
    FROM (SELECT user_id, genre, count(*) AS n FROM user_movies JOIN movie_genres USING (movie_id) GROUP BY ALL)
    GROUP BY user_id
), candidates AS (
    SELECT genre, movie_id, count(*) AS num_raters FROM user_movies JOIN movie_genres USING (movie_id) GROUP BY ALL
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY num_raters DESC, movie_id))::INT AS place,
       genre, movie_id, num_raters
FROM favourites JOIN candidates USING (genre) ANTI JOIN user_movies USING (user_id, movie_id)
QUALIFY place <= 10
