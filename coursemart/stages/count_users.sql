WITH counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
)
SELECT type_stat, courseid, timeend, stattype, count(userid) AS total_users
FROM counters
GROUP BY ALL
