WITH members AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id, r.shortname AS role
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid
    LEFT JOIN mdl_role r ON r.id = m.roleid
    WHERE u.deleted <> 1 AND u.suspended <> 1 AND m.courseid IS NOT NULL
), roles AS (
    SELECT course_id, user_id, count(*) FILTER (role = 'student') > 0 AS studies,
           count(*) FILTER (role IN ('editingteacher', 'teacher')) > 0 AS teaches
    FROM members GROUP BY ALL
), events AS (
    SELECT * FROM mdl_logstore_standard_log JOIN roles ON courseid = course_id AND userid = user_id
    WHERE component IN ('mod_forum', 'mod_assign') AND contextlevel = 70
      AND contextinstanceid IS NOT NULL
), waits AS (
    SELECT course_id, (
        SELECT min(look.timecreated) FROM events look
        WHERE look.teaches AND look.course_id = e.course_id
          AND look.contextinstanceid = e.contextinstanceid
          AND [look.timecreated, look.id] > [e.timecreated, e.id]
    ) - timecreated AS wait
    FROM events e
    WHERE studies AND NOT teaches AND action = 'created'
)
SELECT course_id, count(*) AS contributions, count(wait) AS seen,
       count(*) FILTER (wait <= 604800) AS seen_within_week, avg(wait) AS mean_wait_seconds
FROM waits
GROUP BY ALL
