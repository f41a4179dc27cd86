WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
), counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
)
SELECT 'course_catalog' AS mart, count(*) AS row_count FROM mdl_course
UNION ALL
SELECT 'course_catalog_v2', count(*) FROM mdl_course
UNION ALL
SELECT 'enrolment_roster', count(*)
FROM active u LEFT JOIN mdl_user_enrolments e ON e.userid = u.id
UNION ALL
SELECT 'course_activity', count(*)
FROM (SELECT DISTINCT type_stat, courseid, timeend, stattype FROM counters)
WHERE timeend > 1704067200
UNION ALL
SELECT 'conference_events', count(*)
FROM mdl_logstore_standard_log WHERE component = 'mod_bigbluebuttonbn'
