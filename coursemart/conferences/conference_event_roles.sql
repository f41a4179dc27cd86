WITH enrolled AS (
    SELECT e.*, m.courseid, m.roleid
    FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
    WHERE e.userid IS NOT NULL AND m.courseid IS NOT NULL
)
SELECT l.id, make_timestamp(l.timecreated * 1000000) AS time, action, l.courseid AS course_id,
       l.userid AS user_id, e.id AS enrolment_id, coalesce(shortname, 'no_enroled') AS role_name
FROM mdl_logstore_standard_log l
LEFT JOIN enrolled e
    ON e.userid = l.userid AND e.courseid = l.courseid AND coalesce(timestart, 0) <= l.timecreated
    AND (timeend IS NULL OR timeend = 0 OR timeend > l.timecreated)
LEFT JOIN mdl_role r ON r.id = e.roleid
WHERE component = 'mod_bigbluebuttonbn'
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY coalesce(timestart, 0) DESC, e.id DESC) = 1
