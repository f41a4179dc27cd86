SELECT id, make_timestamp(timecreated * 1000000) AS time_utc,
       to_timestamp(timecreated) AT TIME ZONE 'America/Bogota' AS time,
       strftime(time, '%Y-%m-%d %H:%M:%S') AS time_text, time::DATE AS local_date,
       action, courseid AS course_id, userid AS user_id
FROM mdl_logstore_standard_log
WHERE component = 'mod_bigbluebuttonbn'
