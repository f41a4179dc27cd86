WITH enrolled AS (
    SELECT e.*, m.courseid, m.roleid
    FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
    WHERE e.userid IS NOT NULL AND m.courseid IS NOT NULL
), intervals AS (
    SELECT id, userid, courseid, coalesce(timestart, 0) AS starts, nullif(timeend, 0) AS ends
    FROM enrolled
    WHERE ends IS NULL OR ends > starts
), openings AS (
    SELECT DISTINCT userid, courseid, starts AS span_start
    FROM intervals i
    WHERE NOT EXISTS (
        SELECT 1 FROM intervals o
        WHERE o.userid = i.userid AND o.courseid = i.courseid AND o.starts < i.starts
          AND (o.ends IS NULL OR o.ends >= i.starts))
)
SELECT i.userid AS user_id, i.courseid AS course_id, span_start,
       CASE WHEN count(ends) = count(*) THEN max(ends) END AS span_end, count(*) AS enrolments
FROM intervals i
ASOF JOIN openings o ON o.userid = i.userid AND o.courseid = i.courseid AND i.starts >= span_start
GROUP BY i.userid, i.courseid, span_start
