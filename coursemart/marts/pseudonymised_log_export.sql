SELECT sha256('trial-release:' || userid) AS learner, courseid AS course_id,
       date_trunc('hour', make_timestamp(timecreated * 1000000)) AS hour_start,
       component, target, action
FROM mdl_logstore_standard_log
WHERE userid > 0 AND courseid > 0 AND userid NOT IN (SELECT id FROM mdl_user WHERE deleted = 1)
QUALIFY count(DISTINCT userid) OVER (PARTITION BY courseid, date_trunc('week', hour_start)) >= 5
