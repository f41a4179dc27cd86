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
)
SELECT courseid, date_trunc('week', time) + INTERVAL 1 WEEK AS timeend,
       count(DISTINCT userid) AS users, count(*) FILTER (crud = 'r') AS statsreads,
       count(*) FILTER (crud IN ('c', 'u', 'd')) AS statswrites, course_name, principal_category
FROM log LEFT JOIN named n ON n.id = courseid
WHERE userid > 0 AND courseid > 0
GROUP BY ALL
