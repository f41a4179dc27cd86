WITH counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
)
SELECT type_stat, courseid, timeend, stattype,
       sum(statsreads)::BIGINT AS statsreads, sum(statswrites)::BIGINT AS statswrites
FROM counters
GROUP BY ALL
