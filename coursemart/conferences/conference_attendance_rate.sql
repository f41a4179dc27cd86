WITH students AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid AND m.courseid IS NOT NULL
    JOIN mdl_role r ON r.id = m.roleid AND r.shortname = 'student'
    WHERE u.deleted <> 1 AND u.suspended <> 1
), happened AS (
    SELECT DISTINCT courseid, userid, action, make_timestamp(timecreated * 1000000)::DATE AS day
    FROM mdl_logstore_standard_log WHERE component = 'mod_bigbluebuttonbn'
), classes AS (
    SELECT DISTINCT courseid AS course_id, day FROM happened WHERE action = 'created'
)
SELECT course_id, user_id, count(*) AS class_days, count(j.day) AS attended_days,
       count(j.day) / count(*) AS attendance, max(j.day) AS last_attended
FROM students
JOIN classes c USING (course_id)
LEFT JOIN happened j
    ON j.courseid = course_id AND j.userid = user_id AND j.day = c.day AND j.action = 'joined'
GROUP BY ALL
