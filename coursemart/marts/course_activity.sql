WITH counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
), paths AS (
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
)
SELECT courseid::VARCHAR AS courseid, make_timestamp(timeend * 1000000) AS timeend, stattype,
       count(userid) AS total_users,
       sum(statsreads)::BIGINT AS statsreads, sum(statswrites)::BIGINT AS statswrites,
       type_stat, n.id::VARCHAR AS id, course_name, principal_category, main_category
FROM counters LEFT JOIN named n ON n.id = courseid
WHERE timeend > 1704067200
GROUP BY ALL
