WITH students AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid AND m.courseid IS NOT NULL
    JOIN mdl_role r ON r.id = m.roleid AND r.shortname = 'student'
    WHERE u.deleted <> 1 AND u.suspended <> 1
), sizes AS (
    SELECT course_id AS courseid, count(*) AS students FROM students GROUP BY ALL
)
SELECT courseid, make_timestamp(timeend * 1000000) AS timeend, sizes.students,
       count(DISTINCT s.user_id) FILTER (statsreads > 0) AS readers,
       count(DISTINCT s.user_id) FILTER (statswrites > 0) AS writers,
       count(DISTINCT s.user_id) FILTER (statsreads > 0 OR statswrites > 0) AS active_students,
       active_students / sizes.students AS participation
FROM mdl_stats_user_monthly k
JOIN sizes USING (courseid)
LEFT JOIN students s ON s.course_id = courseid AND s.user_id = userid
WHERE stattype = 'activity' AND timeend > 1704067200
GROUP BY courseid, k.timeend, sizes.students
