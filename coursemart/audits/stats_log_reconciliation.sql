WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), counted AS (
    SELECT courseid, make_timestamp(timeend * 1000000) AS timeend,
           coalesce(sum(statsreads), 0)::BIGINT AS stats_reads,
           coalesce(sum(statswrites), 0)::BIGINT AS stats_writes
    FROM mdl_stats_user_weekly
    WHERE userid > 0 AND courseid > 0 AND stattype = 'activity' AND timeend IS NOT NULL
    GROUP BY ALL
), logged AS (
    SELECT courseid, date_trunc('week', time) + INTERVAL 1 WEEK AS timeend,
           count(*) FILTER (crud = 'r') AS log_reads,
           count(*) FILTER (crud IN ('c', 'u', 'd')) AS log_writes
    FROM log
    WHERE userid > 0 AND courseid > 0
    GROUP BY ALL
)
SELECT *, CASE WHEN log_reads IS NULL THEN 'only_stats' WHEN stats_reads IS NULL THEN 'only_log'
               WHEN (stats_reads, stats_writes) = (log_reads, log_writes) THEN 'match'
               ELSE 'differs' END AS verdict
FROM counted FULL JOIN logged USING (courseid, timeend)
