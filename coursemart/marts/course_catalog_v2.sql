WITH paths AS (
    SELECT *, len(string_split(path, '/'))::INT AS lenght,
           [TRY_CAST(regexp_extract(piece, '^ *[+-]?[0-9]+ *$') AS BIGINT)
            FOR piece IN string_split(path, '/')[2:-2]] AS ancestors
    FROM mdl_course_categories
)
SELECT c.id::VARCHAR AS id, c.category::VARCHAR AS category, c.fullname, c.shortname, c.idnumber,
       c.format, make_timestamp(c.startdate * 1000000) AS startdate,
       make_timestamp(c.enddate * 1000000) AS enddate, c.visible::VARCHAR AS visible, c.lang,
       make_timestamp(c.timecreated * 1000000) AS timecreated,
       make_timestamp(c.timemodified * 1000000) AS timemodified,
       c.originalcourseid::VARCHAR AS originalcourseid,
       c.showactivitydates::VARCHAR AS showactivitydates,
       k.id::VARCHAR AS categoryid, k.name AS category_name,
       CASE WHEN k.id IS NOT NULL THEN coalesce(k.ancestors[1]::VARCHAR, '') END AS lvl_1,
       CASE WHEN k.id IS NOT NULL THEN coalesce(k.ancestors[2]::VARCHAR, '') END AS lvl_2,
       CASE WHEN k.id IS NOT NULL THEN coalesce(k.ancestors[3]::VARCHAR, '') END AS lvl_3,
       a.name AS category_lvl1, b.name AS category_lvl2, d.name AS category_lvl3,
       k.depth::VARCHAR AS depth, k.parent::VARCHAR AS parent, k.path,
       k.lenght::VARCHAR AS lenght, k.visible::VARCHAR AS category_visible
FROM mdl_course c
LEFT JOIN paths k ON k.id = c.category
LEFT JOIN paths a ON a.id = k.ancestors[1]
LEFT JOIN paths b ON b.id = k.ancestors[2]
LEFT JOIN paths d ON d.id = k.ancestors[3]
