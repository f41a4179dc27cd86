WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
)
SELECT u.id AS user_id, e.id AS enrolment_id,
       CASE WHEN e.id IS NULL THEN 'no_enrolment' WHEN m.id IS NULL THEN 'no_method'
            WHEN r.id IS NULL THEN 'no_role' ELSE 'unnamed_role' END AS reason,
       e.enrolid, m.courseid, m.roleid
FROM active u
LEFT JOIN mdl_user_enrolments e ON e.userid = u.id
LEFT JOIN mdl_enrol m ON m.id = e.enrolid
LEFT JOIN mdl_role r ON r.id = m.roleid
WHERE r.shortname IS NULL
