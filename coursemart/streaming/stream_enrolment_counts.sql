WITH merged AS (
    SELECT * FROM mdl_user_enrolments WHERE id NOT IN (SELECT id FROM enrolment_changes)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at) FROM enrolment_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1 AND op <> 'delete'
)
SELECT coalesce(m.courseid, 0) AS course_id, count(*) AS enrolments,
       count(*) FILTER (e.status = 0) AS active, count(*) FILTER (e.status = 1) AS suspended
FROM merged e LEFT JOIN mdl_enrol m ON m.id = e.enrolid
GROUP BY ALL
