WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), periods AS (
    SELECT *, 'weekly' AS type_stat, date_trunc('week', time) + INTERVAL 1 WEEK AS ends FROM log
    UNION ALL
    SELECT *, 'monthly', date_trunc('month', time) + INTERVAL 1 MONTH FROM log
)
SELECT type_stat, courseid, userid, epoch(ends)::BIGINT AS timeend,
       count(*) FILTER (crud = 'r') AS statsreads,
       count(*) FILTER (crud IN ('c', 'u', 'd')) AS statswrites
FROM periods
WHERE userid > 0 AND courseid > 0
GROUP BY ALL
