WITH stats AS (
    SELECT movie_id, count(*) AS num_ratings, max(rating) AS max_rating, avg(rating) AS avg_rating
    FROM ratings
    GROUP BY ALL
)
SELECT movie_id, title, genres, num_ratings, max_rating, avg_rating FROM movies JOIN stats USING (movie_id)
