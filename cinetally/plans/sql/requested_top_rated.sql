WITH entrants AS MATERIALIZED (
    SELECT DISTINCT request_id, month_no, coalesce(time_zone, 'UTC') AS zone_name, top_k, movie_id
    FROM report_requests JOIN movies ON contains(genres, genre)
    WHERE coalesce(time_zone, 'UTC') IN (SELECT name FROM pg_timezone_names())
), stats AS (
    SELECT request_id, top_k, movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
    FROM entrants JOIN dated USING (movie_id)
    WHERE isfinite(rating) AND month(timezone(zone_name, to_timestamp(ts))) = month_no
    GROUP BY ALL
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY avg_rating DESC, movie_id))::INT AS place,
       movie_id, num_ratings, avg_rating
FROM stats
QUALIFY place <= top_k
