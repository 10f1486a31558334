WITH compared AS (
    SELECT user_id, score, (sum(score) OVER movie - score) / nullif(count(*) OVER movie - 1, 0) AS by_others
    FROM scores
    WINDOW movie AS (PARTITION BY movie_id)
), favourites AS (
    SELECT user_id, first(genre ORDER BY n DESC, genre) AS favourite_genre
    FROM (SELECT user_id, genre, count(*) AS n FROM scores JOIN movie_genres USING (movie_id) GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id, count(*) AS num_movies, avg(score) AS own_mean, avg(by_others) AS others_mean, favourite_genre
FROM compared LEFT JOIN favourites USING (user_id)
GROUP BY ALL
