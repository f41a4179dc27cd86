WITH compared AS (
    SELECT coalesce(o.id, n.id) AS id, o.id IS NULL AS added, n.id IS NULL AS removed,
           o.category AS old_category, n.category AS new_category,
           concat_ws(',',
        if(o.category IS DISTINCT FROM n.category, 'category', NULL),
        if(o.enddate IS DISTINCT FROM n.enddate, 'enddate', NULL),
        if(o.format IS DISTINCT FROM n.format, 'format', NULL),
        if(o.fullname IS DISTINCT FROM n.fullname, 'fullname', NULL),
        if(o.idnumber IS DISTINCT FROM n.idnumber, 'idnumber', NULL),
        if(o.lang IS DISTINCT FROM n.lang, 'lang', NULL),
        if(o.originalcourseid IS DISTINCT FROM n.originalcourseid, 'originalcourseid', NULL),
        if(o.shortname IS DISTINCT FROM n.shortname, 'shortname', NULL),
        if(o.showactivitydates IS DISTINCT FROM n.showactivitydates, 'showactivitydates', NULL),
        if(o.startdate IS DISTINCT FROM n.startdate, 'startdate', NULL),
        if(o.timecreated IS DISTINCT FROM n.timecreated, 'timecreated', NULL),
        if(o.timemodified IS DISTINCT FROM n.timemodified, 'timemodified', NULL),
        if(o.visible IS DISTINCT FROM n.visible, 'visible', NULL)
           ) AS differing
    FROM mdl_course o FULL JOIN mdl_course_next n ON o.id = n.id
)
SELECT id, CASE WHEN added THEN 'insert' WHEN removed THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN NOT added AND NOT removed THEN differing END AS changed_columns,
       old_category, new_category
FROM compared
WHERE added OR removed OR differing <> ''
