SELECT user_id, movie_id, ts, wall_clock AS rated_at, wall_clock::DATE AS rating_date, month(wall_clock)::INT AS month
FROM (SELECT *, timezone('Europe/Helsinki', timezone('UTC', rated_at)) AS wall_clock FROM timed)
