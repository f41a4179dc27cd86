WITH enrolled AS (
    SELECT e.*, m.courseid, m.roleid
    FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
    WHERE e.userid IS NOT NULL AND m.courseid IS NOT NULL
), uncovered AS (
    SELECT l.*, EXISTS (
        SELECT 1 FROM enrolled e WHERE e.userid = l.userid AND e.courseid = l.courseid) AS member
    FROM mdl_logstore_standard_log l JOIN mdl_course c ON c.id = l.courseid AND c.category > 0
    WHERE l.userid > 0 AND NOT EXISTS (
        SELECT 1 FROM enrolled e
        WHERE e.userid = l.userid AND e.courseid = l.courseid
          AND (timestart IS NULL OR timestart <= l.timecreated)
          AND (timeend IS NULL OR timeend = 0 OR timeend > l.timecreated))
)
SELECT courseid AS course_id, userid AS user_id,
       if(member, 'outside_dates', 'never_enrolled') AS reason, count(*) AS events,
       make_timestamp(min(timecreated) * 1000000) AS first_event,
       make_timestamp(max(timecreated) * 1000000) AS last_event
FROM uncovered
GROUP BY ALL
