WITH students AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid AND m.courseid IS NOT NULL
    JOIN mdl_role r ON r.id = m.roleid AND r.shortname = 'student'
    WHERE u.deleted <> 1 AND u.suspended <> 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS size FROM students
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared,
       a.size AS students_a, b.size AS students_b,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.size, b.size
HAVING count(*) >= 2
