WITH paths AS (
    SELECT *, len(string_split(path, '/'))::INT AS lenght,
           [TRY_CAST(regexp_extract(piece, '^ *[+-]?[0-9]+ *$') AS BIGINT)
            FOR piece IN string_split(path, '/')[2:-2]] AS ancestors
    FROM mdl_course_categories
)
SELECT c.*, k.id AS categoryid, k.name AS category_name,
       k.ancestors[1] AS lvl_1, k.ancestors[2] AS lvl_2,
       a.name AS category_lvl1, b.name AS category_lvl2,
       k.depth, k.parent, k.path, k.lenght, k.visible AS category_visible
FROM mdl_course c
LEFT JOIN paths k ON k.id = c.category
LEFT JOIN paths a ON a.id = k.ancestors[1]
LEFT JOIN paths b ON b.id = k.ancestors[2]
