WITH paths AS (
    SELECT *, len(string_split(path, '/'))::INT AS lenght,
           [TRY_CAST(regexp_extract(piece, '^ *[+-]?[0-9]+ *$') AS BIGINT)
            FOR piece IN string_split(path, '/')[2:-2]] AS ancestors
    FROM mdl_course_categories
), named AS (
    SELECT c.id, c.fullname AS course_name, a.name AS principal_category, b.name AS main_category
    FROM mdl_course c
    LEFT JOIN paths k ON k.id = c.category
    LEFT JOIN paths a ON a.id = k.ancestors[1]
    LEFT JOIN paths b ON b.id = k.ancestors[2]
), log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), used AS (
    SELECT date_trunc('month', time)::DATE AS month, principal_category,
           count(*) FILTER (action = 'created') AS meetings,
           count(*) FILTER (action = 'joined') AS joins,
           count(*) FILTER (action = 'viewed' AND target = 'recording') AS recording_views,
           count(DISTINCT userid) FILTER (action = 'joined' AND userid > 0) AS participants,
           count(DISTINCT n.id) FILTER (action = 'created') AS meeting_courses
    FROM log LEFT JOIN named n ON n.id = courseid
    WHERE component = 'mod_bigbluebuttonbn'
    GROUP BY ALL
)
SELECT *, meeting_courses / (
    SELECT nullif(count(*), 0) FROM named n
    WHERE n.principal_category IS NOT DISTINCT FROM used.principal_category) AS adoption
FROM used
