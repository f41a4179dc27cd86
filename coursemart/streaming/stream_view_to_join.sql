WITH rooms AS (
    SELECT *, contextinstanceid AS room_id, make_timestamp(timecreated * 1000000) AS time,
           row_number() OVER (ORDER BY timecreated, id) AS seq
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND contextinstanceid IS NOT NULL
)
SELECT v.id AS view_id, v.room_id, v.userid AS user_id, v.time AS viewed_at, j.id AS join_id,
       j.timecreated - v.timecreated AS wait_seconds
FROM rooms v
LEFT JOIN rooms j ON j.room_id = v.room_id AND j.userid = v.userid AND j.action = 'joined'
                 AND j.timecreated BETWEEN v.timecreated AND v.timecreated + 600
WHERE v.target = 'activity' AND v.action = 'viewed' AND v.userid > 0
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY j.seq) = 1
