WITH counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
)
SELECT type_stat, courseid, make_timestamp(timeend * 1000000) AS timeend, stattype,
       count(userid) AS total_users,
       sum(statsreads)::BIGINT AS statsreads, sum(statswrites)::BIGINT AS statswrites,
       if(counters.timeend <= epoch(DATE '2024-05-31'), DATE '2024-05-31', DATE '2024-06-29')
           AS loaded_as_of
FROM counters
WHERE timeend > 1704067200
GROUP BY ALL
