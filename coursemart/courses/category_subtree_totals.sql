WITH paths AS (
    SELECT *, len(string_split(path, '/'))::INT AS lenght,
           [TRY_CAST(regexp_extract(piece, '^ *[+-]?[0-9]+ *$') AS BIGINT)
            FOR piece IN string_split(path, '/')[2:-2]] AS ancestors
    FROM mdl_course_categories
), members AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id, r.shortname AS role
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid
    LEFT JOIN mdl_role r ON r.id = m.roleid
    WHERE u.deleted <> 1 AND u.suspended <> 1 AND m.courseid IS NOT NULL
), placed AS (
    SELECT c.id AS course_id, c.category, unnest(list_append(k.ancestors, k.id)) AS under
    FROM mdl_course c JOIN paths k ON k.id = c.category
)
SELECT k.id AS categoryid, k.name AS category_name,
       count(DISTINCT p.course_id) FILTER (p.category = k.id) AS own_courses,
       count(DISTINCT p.course_id) AS subtree_courses, count(DISTINCT m.user_id) AS subtree_users
FROM paths k
LEFT JOIN placed p ON p.under = k.id
LEFT JOIN members m ON m.course_id = p.course_id
GROUP BY ALL
