WITH students AS (
    SELECT DISTINCT m.courseid AS course_id, u.id AS user_id
    FROM mdl_user u
    JOIN mdl_user_enrolments e ON e.userid = u.id
    JOIN mdl_enrol m ON m.id = e.enrolid AND m.courseid IS NOT NULL
    JOIN mdl_role r ON r.id = m.roleid AND r.shortname = 'student'
    WHERE u.deleted <> 1 AND u.suspended <> 1
), work AS (
    SELECT course_id, user_id,
           sum(coalesce(statsreads, 0) + coalesce(statswrites, 0))::BIGINT AS actions
    FROM students
    LEFT JOIN mdl_stats_user_weekly ON courseid = course_id AND userid = user_id
                                   AND stattype = 'activity' AND timeend > 1704067200
    GROUP BY ALL
)
SELECT *, rank() OVER (class ORDER BY actions DESC) AS place,
       (rank() OVER (class ORDER BY actions) - 1) / count(*) OVER class AS share_below,
       avg(actions) OVER class AS course_mean
FROM work
WINDOW class AS (PARTITION BY course_id)
