WITH RECURSIVE family AS (
    SELECT id, id AS origin_id, fullname AS origin_name, 0 AS generation
    FROM mdl_course
    WHERE originalcourseid IS NULL OR originalcourseid = id
       OR originalcourseid NOT IN (SELECT id FROM mdl_course)
    UNION ALL
    SELECT c.id, origin_id, origin_name, generation + 1
    FROM family f JOIN mdl_course c ON c.originalcourseid = f.id AND c.id <> f.id
)
SELECT id AS course_id, origin_id, origin_name, generation,
       nullif(count(origin_id) OVER (PARTITION BY origin_id), 0) AS family_size
FROM mdl_course LEFT JOIN family USING (id)
