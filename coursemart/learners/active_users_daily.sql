WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), seen AS (
    SELECT DISTINCT userid, time::DATE AS active,
           min(time::DATE) OVER (PARTITION BY userid) AS first_day
    FROM log WHERE userid > 0
), days AS (
    SELECT unnest(generate_series(min(active), max(active), INTERVAL 1 DAY))::DATE AS day FROM seen
)
SELECT day, count(DISTINCT userid) FILTER (active = day) AS daily_users,
       count(DISTINCT userid) FILTER (active >= day - 6) AS weekly_users,
       count(DISTINCT userid) AS monthly_users,
       count(DISTINCT userid) FILTER (first_day = day) AS new_users,
       daily_users / nullif(monthly_users, 0) AS stickiness
FROM days LEFT JOIN seen ON active BETWEEN day - 29 AND day
GROUP BY day
