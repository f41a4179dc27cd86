WITH local_log AS (
    SELECT *, to_timestamp(timecreated) AT TIME ZONE 'America/Bogota' AS time
    FROM mdl_logstore_standard_log WHERE userid > 0
)
SELECT component, isodow(time)::INT AS weekday, hour(time)::INT AS hour, count(*) AS events,
       count(DISTINCT userid) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY component) AS share
FROM local_log
GROUP BY 1, 2, 3
