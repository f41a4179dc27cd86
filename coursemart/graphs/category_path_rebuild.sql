WITH RECURSIVE walk AS (
    SELECT id, id AS at_id, parent, [id] AS seen FROM mdl_course_categories
    UNION ALL
    SELECT w.id, k.id, k.parent, list_prepend(k.id, w.seen)
    FROM walk w JOIN mdl_course_categories k ON k.id = w.parent
    WHERE w.parent <> 0 AND NOT list_contains(w.seen, k.id)
), ends AS (
    SELECT id, CASE WHEN parent = 0 THEN 'rooted' WHEN list_contains(seen, parent) THEN 'loop'
                    ELSE 'orphan' END AS state,
           if(parent = 0, '/' || array_to_string(seen, '/'), NULL) AS new_path,
           if(parent = 0, len(seen), NULL)::INT AS new_depth
    FROM walk
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(seen) DESC) = 1
)
SELECT id AS categoryid, state, new_path, new_depth,
       state = 'rooted' AND path IS DISTINCT FROM new_path AS stale,
       if(stale, (SELECT count(*) FROM mdl_course c WHERE c.category = k.id), 0) AS affected_courses
FROM ends JOIN mdl_course_categories k USING (id)
