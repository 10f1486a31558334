WITH counts AS (
    SELECT date_trunc('month', rated_at)::DATE AS month_start, movie_id, count(*) AS num_ratings
    FROM dated
    WHERE movie_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY num_ratings DESC, movie_id) AS place FROM counts
)
SELECT chart.month_start, chart.place::INT AS place, chart.movie_id, chart.num_ratings, earlier.place AS previous_place
FROM ranked chart
LEFT JOIN ranked earlier
       ON earlier.movie_id = chart.movie_id AND earlier.month_start + INTERVAL 1 MONTH = chart.month_start
WHERE chart.place <= 10
