SELECT genre, rating_date,
       count(*) FILTER (file_date - rating_date <= 7) AS on_time_ratings,
       count(*) FILTER (file_date - rating_date > 7) AS late_ratings,
       avg(rating) FILTER (file_date - rating_date <= 7 AND isfinite(rating)) AS avg_rating
FROM (SELECT *, rated_at::DATE AS rating_date FROM logged WHERE rated_at IS NOT NULL)
JOIN movie_genres USING (movie_id)
GROUP BY ALL
