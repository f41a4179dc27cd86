WITH counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
), marked AS (
    SELECT *,
           id < max(id) OVER (PARTITION BY type_stat, courseid, timeend, stattype, userid) AS extra
    FROM counters
    WHERE userid IS NOT NULL
)
SELECT type_stat, courseid, make_timestamp(timeend * 1000000) AS timeend, stattype,
       count(*) AS total_users, count(DISTINCT userid) AS distinct_users,
       coalesce(sum(statsreads) FILTER (extra), 0)::BIGINT AS surplus_reads,
       coalesce(sum(statswrites) FILTER (extra), 0)::BIGINT AS surplus_writes
FROM marked
GROUP BY ALL
HAVING bool_or(extra)
