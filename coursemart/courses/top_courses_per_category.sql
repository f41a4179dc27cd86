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
), totals AS (
    SELECT make_timestamp(timeend * 1000000) AS timeend, principal_category, courseid, course_name,
           coalesce(sum(statsreads), 0)::BIGINT AS statsreads
    FROM mdl_stats_user_monthly JOIN named n ON n.id = courseid
    WHERE stattype = 'activity' AND timeend > 1704067200
    GROUP BY ALL
)
SELECT *, (row_number() OVER (peers ORDER BY statsreads DESC, courseid))::INT AS place,
       statsreads / nullif(sum(statsreads) OVER peers, 0) AS share
FROM totals
WINDOW peers AS (PARTITION BY timeend, principal_category)
QUALIFY place <= 5
