WITH zones AS MATERIALIZED (
    SELECT name AS time_zone
    FROM pg_timezone_names()
    WHERE name IN (SELECT coalesce(time_zone, 'UTC') FROM report_requests)
), shifted AS (
    SELECT time_zone, month(timezone(time_zone, to_timestamp(ts)))::INT AS month, month(rated_at) AS utc_month
    FROM dated, zones
)
SELECT time_zone, month, count(*) AS num_ratings, count(*) FILTER (month <> utc_month) AS moved_in
FROM shifted
GROUP BY ALL
