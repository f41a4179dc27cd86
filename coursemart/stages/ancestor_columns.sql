WITH paths AS (
    SELECT *, len(string_split(path, '/'))::INT AS lenght,
           [TRY_CAST(regexp_extract(piece, '^ *[+-]?[0-9]+ *$') AS BIGINT)
            FOR piece IN string_split(path, '/')[2:-2]] AS ancestors
    FROM mdl_course_categories
)
SELECT id, path, ancestors[1] AS lvl_1, ancestors[2] AS lvl_2, ancestors[3] AS lvl_3 FROM paths
