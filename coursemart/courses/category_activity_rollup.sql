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
SELECT type_stat, make_timestamp(timeend * 1000000) AS timeend,
       CASE grouping(principal_category, main_category)
           WHEN 0 THEN 'main' WHEN 1 THEN 'principal' ELSE 'total' END AS level,
       principal_category, main_category, count(DISTINCT courseid) AS courses,
       coalesce(sum(statsreads), 0)::BIGINT AS statsreads,
       coalesce(sum(statswrites), 0)::BIGINT AS statswrites
FROM counters LEFT JOIN named n ON n.id = courseid
WHERE stattype = 'activity' AND timeend > 1704067200
GROUP BY type_stat, counters.timeend, ROLLUP (principal_category, main_category)
