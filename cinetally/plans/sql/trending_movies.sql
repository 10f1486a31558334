WITH weeks AS (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, movie_id, count(*) AS num_ratings
    FROM dated
    WHERE movie_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(sum(earlier.num_ratings), 0)::BIGINT AS prior_ratings
    FROM weeks this
    LEFT JOIN weeks earlier
           ON earlier.movie_id = this.movie_id AND this.week_start - earlier.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id))::INT AS place,
       movie_id, num_ratings, prior_ratings, gain
FROM (SELECT *, num_ratings - prior_ratings / 4 AS gain FROM compared)
WHERE gain > 0
QUALIFY place <= 10
