WITH faults AS (
    SELECT k.id AS categoryid, k.parent, k.depth, k.path, unnest([
        CASE WHEN k.path IS NULL OR k.path = '' THEN 'no_path' END,
        CASE WHEN k.parent IS NULL OR (k.parent <> 0 AND p.id IS NULL) THEN 'unknown_parent' END,
        CASE WHEN k.path <> ''
              AND k.depth IS DISTINCT FROM length(k.path) - length(replace(k.path, '/', ''))
             THEN 'depth_mismatch' END,
        CASE WHEN k.path <> '' AND (
                  (k.parent = 0 AND k.path <> '/' || k.id)
                  OR (k.parent <> 0 AND p.path <> '' AND k.path <> p.path || '/' || k.id))
             THEN 'path_mismatch' END
    ]) AS fault
    FROM mdl_course_categories k LEFT JOIN mdl_course_categories p ON p.id = k.parent
)
SELECT * FROM faults WHERE fault IS NOT NULL
