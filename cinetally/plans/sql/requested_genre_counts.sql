WITH entries AS (
    SELECT movie_id, genres, best
    FROM movies
    JOIN (SELECT movie_id, max(rating) AS best FROM ratings WHERE isfinite(rating) GROUP BY ALL) USING (movie_id)
)
SELECT request_id, count(movie_id) AS num_entries, count(DISTINCT movie_id) AS num_movies
FROM report_requests LEFT JOIN entries ON contains(genres, genre) AND best >= min_rating
GROUP BY ALL
