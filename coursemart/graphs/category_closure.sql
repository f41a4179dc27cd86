WITH RECURSIVE walk AS (
    SELECT id, id AS at_id, parent, [id] AS seen FROM mdl_course_categories
    UNION ALL
    SELECT w.id, k.id, k.parent, list_prepend(k.id, w.seen)
    FROM walk w JOIN mdl_course_categories k ON k.id = w.parent
    WHERE w.parent <> 0 AND NOT list_contains(w.seen, k.id)
)
SELECT w.id AS categoryid, at_id AS ancestor_id, (len(seen) - 1)::INT AS distance,
       k.name AS ancestor_name
FROM walk w JOIN mdl_course_categories k ON k.id = at_id
