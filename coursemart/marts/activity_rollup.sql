WITH counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
)
SELECT courseid, make_timestamp(timeend * 1000000) AS timeend, stattype, type_stat,
       count(userid) AS total_users,
       sum(statsreads)::BIGINT AS statsreads, sum(statswrites)::BIGINT AS statswrites
FROM counters
WHERE timeend > 1704067200
GROUP BY ALL
