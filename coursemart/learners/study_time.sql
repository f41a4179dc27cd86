WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), steps AS (
    SELECT *, lead(timecreated) OVER in_order - timecreated AS pause
    FROM log
    WHERE userid > 0
    WINDOW in_order AS (PARTITION BY userid ORDER BY timecreated, id)
)
SELECT userid AS user_id, courseid AS course_id, date_trunc('week', time)::DATE AS week_start,
       sum(if(pause <= 1800, pause, 0))::BIGINT AS seconds, count(*) AS events
FROM steps
WHERE courseid > 0
GROUP BY ALL
