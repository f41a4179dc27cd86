WITH paths AS (
    SELECT *, len(string_split(path, '/'))::INT AS lenght,
           [TRY_CAST(regexp_extract(piece, '^ *[+-]?[0-9]+ *$') AS BIGINT)
            FOR piece IN string_split(path, '/')[2:-2]] AS ancestors
    FROM mdl_course_categories
), spread AS (
    SELECT *, unnest(range(1, levels + 1))::INT AS level
    FROM (SELECT *, max(lenght) OVER () - 2 AS levels FROM paths)
)
SELECT s.id AS categoryid, s.name AS category_name, s.lenght, s.levels, s.level,
       s.ancestors[s.level] AS ancestor_id, a.name AS ancestor_name
FROM spread s LEFT JOIN paths a ON a.id = s.ancestors[s.level]
