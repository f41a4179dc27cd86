WITH students AS (
    SELECT DISTINCT m.courseid, u.id AS userid
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid
    JOIN mdl_role r ON r.id = m.roleid
    WHERE u.deleted <> 1 AND u.suspended <> 1 AND r.shortname = 'student'
), steps AS (
    SELECT courseid, component, contextinstanceid, s.userid, timecreated,
           action IN ('submitted', 'created') AS hands_in,
           min(timecreated) FILTER (action = 'viewed')
               OVER (PARTITION BY courseid, component, contextinstanceid, s.userid) AS first_view
    FROM mdl_logstore_standard_log LEFT JOIN students s USING (courseid, userid)
    WHERE component IN ('mod_quiz', 'mod_assign') AND contextlevel = 70 AND courseid > 0
      AND contextinstanceid IS NOT NULL
), attempts AS (
    SELECT courseid, component, contextinstanceid, userid, first_view,
           bool_or(hands_in) AS hands_in,
           min(timecreated - first_view)
               FILTER (hands_in AND timecreated >= first_view AND userid IS NOT NULL) AS seconds
    FROM steps
    GROUP BY ALL
)
SELECT courseid AS course_id, component, contextinstanceid AS activity_id,
       (SELECT count(*) FROM students s WHERE s.courseid = a.courseid) AS students,
       count(userid) FILTER (first_view IS NOT NULL) AS opened,
       count(userid) FILTER (hands_in) AS handed_in,
       count(seconds) AS completed, quantile_disc(seconds, 0.5) AS median_seconds
FROM attempts a
GROUP BY courseid, component, contextinstanceid
