WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
)
SELECT date_trunc('month', time)::DATE AS month, ip, count(*) AS events,
       (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_events
FROM log
WHERE ip IS NOT NULL
GROUP BY month, ip
QUALIFY events * 100 >= month_events
