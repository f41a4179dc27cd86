WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), seen AS (
    SELECT DISTINCT userid, date_trunc('week', time)::DATE AS week FROM log WHERE userid > 0
), cohorts AS (
    SELECT userid, min(week) AS cohort_week FROM seen GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(((SELECT max(week) FROM seen) - cohort_week) // 7 + 1))::INT
                  AS week_offset
    FROM cohorts
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(s.userid) AS active_users,
       count(s.userid) / count(*) AS retention
FROM grid g LEFT JOIN seen s ON s.userid = g.userid AND s.week = cohort_week + 7 * week_offset
GROUP BY ALL
