SELECT id, timecreated,
       strftime(to_timestamp(timecreated) AT TIME ZONE 'America/Bogota', '%Y-%m-%d %H:%M:%S')
           AS time_text
FROM mdl_logstore_standard_log
