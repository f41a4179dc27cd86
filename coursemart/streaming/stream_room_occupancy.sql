WITH rooms AS (
    SELECT *, contextinstanceid AS room_id, make_timestamp(timecreated * 1000000) AS time,
           row_number() OVER (ORDER BY timecreated, id) AS seq
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND contextinstanceid IS NOT NULL
), marked AS (
    SELECT *, action = 'joined' AND userid > 0 AND NOT EXISTS (
        SELECT 1 FROM rooms later
        WHERE later.room_id = r.room_id AND later.seq > r.seq
          AND (later.action IN ('ended', 'created')
               OR (later.userid = r.userid AND later.action IN ('joined', 'left')))) AS still_in
    FROM rooms r
    WHERE action IN ('created', 'joined', 'left', 'ended')
)
SELECT room_id, count(*) FILTER (still_in) AS present,
       count(DISTINCT userid) FILTER (action = 'joined' AND userid > 0) AS visitors,
       arg_max(action, seq) AS last_action, max(time) AS last_event
FROM marked
GROUP BY room_id
