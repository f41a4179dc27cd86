WITH RECURSIVE students AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid AND m.courseid IS NOT NULL
    JOIN mdl_role r ON r.id = m.roleid AND r.shortname = 'student'
    WHERE u.deleted <> 1 AND u.suspended <> 1
), subsets AS (
    SELECT user_id, [course_id] AS ids FROM students
    UNION ALL
    SELECT s.user_id, list_append(ids, s.course_id) AS grown
    FROM subsets JOIN students s ON s.user_id = subsets.user_id AND s.course_id > ids[-1]
    WHERE len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= 3
)
SELECT array_to_string(ids, ',') AS courses, len(ids)::INT AS size, count(*) AS students
FROM subsets
WHERE len(ids) >= 3
GROUP BY ids
