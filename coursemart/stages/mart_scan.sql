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
)
SELECT id::VARCHAR AS id, course_name AS fullname, principal_category AS category_lvl1,
       main_category AS category_lvl2
FROM named
