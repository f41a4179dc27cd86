WITH links AS (
    SELECT 'mdl_course_categories.parent',
           ARRAY(SELECT parent FROM mdl_course_categories),
           ARRAY(SELECT id FROM mdl_course_categories)
    UNION ALL
    SELECT 'mdl_course.category',
           ARRAY(SELECT category FROM mdl_course),
           ARRAY(SELECT id FROM mdl_course_categories)
    UNION ALL
    SELECT 'mdl_user_enrolments.userid',
           ARRAY(SELECT userid FROM mdl_user_enrolments),
           ARRAY(SELECT id FROM mdl_user)
    UNION ALL
    SELECT 'mdl_logstore_standard_log.userid',
           ARRAY(SELECT userid FROM mdl_logstore_standard_log),
           ARRAY(SELECT id FROM mdl_user)
    UNION ALL
    SELECT 'mdl_user_enrolments.enrolid',
           ARRAY(SELECT enrolid FROM mdl_user_enrolments),
           ARRAY(SELECT id FROM mdl_enrol)
    UNION ALL
    SELECT 'mdl_enrol.roleid',
           ARRAY(SELECT roleid FROM mdl_enrol),
           ARRAY(SELECT id FROM mdl_role)
    UNION ALL
    SELECT 'mdl_enrol.courseid',
           ARRAY(SELECT courseid FROM mdl_enrol),
           ARRAY(SELECT id FROM mdl_course)
    UNION ALL
    SELECT 'mdl_stats_user_monthly.courseid',
           ARRAY(SELECT courseid FROM mdl_stats_user_monthly),
           ARRAY(SELECT id FROM mdl_course)
    UNION ALL
    SELECT 'mdl_stats_user_weekly.courseid',
           ARRAY(SELECT courseid FROM mdl_stats_user_weekly),
           ARRAY(SELECT id FROM mdl_course)
    UNION ALL
    SELECT 'mdl_logstore_standard_log.courseid',
           ARRAY(SELECT courseid FROM mdl_logstore_standard_log),
           ARRAY(SELECT id FROM mdl_course)
)
SELECT reference, len(held) AS total_rows, len([v FOR v IN held IF v IS NULL]) AS null_rows,
       len([v FOR v IN held IF v = 0]) AS zero_rows, len(orphans) AS orphan_rows,
       len(list_distinct(orphans)) AS orphan_values
FROM (
    SELECT reference, held, [v FOR v IN held IF v <> 0 AND NOT list_contains(ids, v)] AS orphans
    FROM links AS link(reference, held, ids)
)
