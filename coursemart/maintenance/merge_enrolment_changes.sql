WITH merged AS (
    SELECT * FROM mdl_user_enrolments WHERE id NOT IN (SELECT id FROM enrolment_changes)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at) FROM enrolment_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1 AND op <> 'delete'
)
SELECT * FROM merged
