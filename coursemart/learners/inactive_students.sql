WITH students AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid AND m.courseid IS NOT NULL
    JOIN mdl_role r ON r.id = m.roleid AND r.shortname = 'student'
    WHERE u.deleted <> 1 AND u.suspended <> 1
), visits AS (
    SELECT courseid AS course_id, userid AS user_id, max(timecreated) AS seen
    FROM mdl_logstore_standard_log WHERE timecreated < epoch(DATE '2024-06-29') GROUP BY ALL
)
SELECT course_id, user_id, email, make_timestamp(seen * 1000000) AS last_seen,
       floor((epoch(DATE '2024-06-29') - seen) / 86400)::INT AS days_inactive
FROM students
LEFT JOIN visits USING (course_id, user_id)
JOIN mdl_course c ON c.id = course_id
JOIN mdl_user u ON u.id = user_id
WHERE startdate <= epoch(DATE '2024-05-30')
  AND (enddate IS NULL OR enddate = 0 OR enddate > epoch(DATE '2024-06-29'))
  AND (seen IS NULL OR seen < epoch(DATE '2024-05-30'))
