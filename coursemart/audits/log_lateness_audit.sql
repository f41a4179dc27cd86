WITH arrivals AS (
    SELECT timecreated, max(timecreated) OVER (ORDER BY id) - timecreated AS lateness
    FROM mdl_logstore_standard_log
)
SELECT date_trunc('month', make_timestamp(timecreated * 1000000))::DATE AS month,
       count(*) AS events, count(*) FILTER (lateness > 3600) AS over_an_hour,
       count(*) FILTER (lateness > 86400) AS over_a_day, max(lateness) AS max_seconds
FROM arrivals
GROUP BY ALL
