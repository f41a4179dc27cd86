WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
)
SELECT u.id, e.enrolid AS enrol_user_enrolid, coalesce(m.courseid, 0) AS enrol_courseid,
       m.roleid AS enrol_roleid, coalesce(r.shortname, 'no_enroled') AS role_name
FROM active u
LEFT JOIN mdl_user_enrolments e ON e.userid = u.id
LEFT JOIN mdl_enrol m ON m.id = e.enrolid
LEFT JOIN mdl_role r ON r.id = m.roleid
