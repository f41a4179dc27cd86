WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
), merged AS (
    SELECT * FROM mdl_user_enrolments WHERE id NOT IN (SELECT id FROM enrolment_changes)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at) FROM enrolment_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1 AND op <> 'delete'
)
SELECT u.id AS user_id, u.username, e.id AS enrolment_id, e.status AS enrol_user_status,
       make_timestamp(nullif(e.timeend, 0) * 1000000) AS enrol_user_timeend,
       coalesce(m.courseid, 0) AS enrol_courseid, coalesce(r.shortname, 'no_enroled') AS role_name
FROM active u
LEFT JOIN merged e ON e.userid = u.id
LEFT JOIN mdl_enrol m ON m.id = e.enrolid
LEFT JOIN mdl_role r ON r.id = m.roleid
