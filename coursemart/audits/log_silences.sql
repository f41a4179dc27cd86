WITH gaps AS (
    SELECT timecreated AS earlier, lead(timecreated) OVER (ORDER BY timecreated) AS later
    FROM mdl_logstore_standard_log
    QUALIFY later - earlier > 3600
)
SELECT make_timestamp(earlier * 1000000) AS silent_from,
       make_timestamp(later * 1000000) AS silent_until,
       later - earlier AS seconds, count(*) AS events_hour_before
FROM gaps JOIN mdl_logstore_standard_log ON timecreated > earlier - 3600 AND timecreated <= earlier
GROUP BY ALL
