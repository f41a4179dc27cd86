WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), marked AS (
    SELECT *, coalesce(timecreated - lag(timecreated) OVER in_order > 1800, true) AS opens
    FROM log
    WHERE userid > 0
    WINDOW in_order AS (PARTITION BY userid ORDER BY timecreated, id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY userid ORDER BY timecreated, id) AS number
    FROM marked
)
SELECT userid AS user_id, number::INT AS session_number, min(time) AS started, max(time) AS ended,
       count(*) AS events, count(DISTINCT courseid) FILTER (courseid > 0) AS courses,
       first(component ORDER BY timecreated, id) AS entry_component,
       last(component ORDER BY timecreated, id) AS exit_component
FROM numbered
GROUP BY ALL
