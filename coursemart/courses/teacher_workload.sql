WITH members AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id, r.shortname AS role
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid
    LEFT JOIN mdl_role r ON r.id = m.roleid
    WHERE u.deleted <> 1 AND u.suspended <> 1 AND m.courseid IS NOT NULL
), taught AS (
    SELECT DISTINCT course_id, user_id FROM members WHERE role IN ('editingteacher', 'teacher')
), opened AS (
    SELECT user_id, count(*) AS meetings
    FROM taught JOIN mdl_logstore_standard_log ON courseid = course_id AND userid = user_id
    WHERE component = 'mod_bigbluebuttonbn' AND action = 'created'
    GROUP BY ALL
)
SELECT t.user_id, count(DISTINCT t.course_id) AS courses, count(s.user_id) AS seats,
       count(DISTINCT s.user_id) AS students, coalesce(max(meetings), 0) AS meetings
FROM taught t
LEFT JOIN members s ON s.course_id = t.course_id AND s.role = 'student'
LEFT JOIN opened o ON o.user_id = t.user_id
GROUP BY t.user_id
