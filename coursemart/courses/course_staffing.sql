WITH members AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id, r.shortname AS role
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid
    LEFT JOIN mdl_role r ON r.id = m.roleid
    WHERE u.deleted <> 1 AND u.suspended <> 1 AND m.courseid IS NOT NULL
), counts AS (
    SELECT c.id AS course_id, fullname AS course_name, count(DISTINCT user_id) AS members,
           count(DISTINCT user_id) FILTER (role = 'student') AS students,
           count(DISTINCT user_id) FILTER (role IN ('editingteacher', 'teacher')) AS teachers,
           count(DISTINCT user_id) FILTER (
               role IS NULL OR role NOT IN ('student', 'editingteacher', 'teacher')) AS others
    FROM mdl_course c LEFT JOIN members m ON m.course_id = c.id
    GROUP BY ALL
)
SELECT *, students / nullif(teachers, 0) AS students_per_teacher,
       students > 0 AND teachers = 0 AS unstaffed
FROM counts
