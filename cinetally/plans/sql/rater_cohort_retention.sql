WITH members AS (
    SELECT user_id, date_trunc('month', min(rated_at))::DATE AS cohort_start
    FROM dated
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), cohorts AS (
    SELECT cohort_start, count(*) AS cohort_users FROM members GROUP BY ALL
)
SELECT cohort_start, date_diff('month', cohort_start, rated_at::DATE)::INT AS months_later,
       count(DISTINCT user_id) AS active_users, cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM dated JOIN members USING (user_id) JOIN cohorts USING (cohort_start)
GROUP BY cohort_start, months_later, cohort_users
