WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), marked AS (
    SELECT *, coalesce(timecreated - lag(timecreated) OVER in_order > 1800, true) AS opens
    FROM log
    WHERE userid > 0 AND courseid > 0
    WINDOW in_order AS (PARTITION BY userid, courseid ORDER BY timecreated, id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY userid, courseid ORDER BY timecreated, id) AS visit
    FROM marked
)
SELECT userid AS user_id, courseid AS course_id, min(time) AS started, max(time) AS ended,
       count(*) AS events, count(*) FILTER (crud IN ('c', 'u', 'd')) AS writes
FROM numbered
GROUP BY userid, courseid, visit
