SELECT l.id, make_timestamp(l.timecreated * 1000000) AS time, action, courseid AS course_id,
       if(u.id IS NULL, userid, NULL) AS user_id, if(u.id IS NULL, ip, NULL) AS ip_address,
       u.id IS NOT NULL AS erased
FROM mdl_logstore_standard_log l LEFT JOIN mdl_user u ON u.id = userid AND u.deleted = 1
WHERE component = 'mod_bigbluebuttonbn'
