WITH rooms AS (
    SELECT *, contextinstanceid AS room_id, make_timestamp(timecreated * 1000000) AS time,
           row_number() OVER (ORDER BY timecreated, id) AS seq
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND contextinstanceid IS NOT NULL
), meetings AS (
    SELECT *, lead(seq) OVER in_order AS closing,
           if(lead(action) OVER in_order = 'ended', lead(time) OVER in_order, NULL) AS ended
    FROM rooms
    WHERE action IN ('created', 'ended')
    WINDOW in_order AS (PARTITION BY room_id ORDER BY seq)
    QUALIFY action = 'created'
)
SELECT m.id AS meeting_id, m.room_id, m.courseid AS course_id, m.time AS started, ended,
       date_diff('second', m.time, ended) AS seconds, count(j.id) AS joins,
       count(DISTINCT j.userid) FILTER (j.userid > 0) AS participants
FROM meetings m
LEFT JOIN rooms j ON j.room_id = m.room_id AND j.action = 'joined' AND j.seq > m.seq
                 AND (closing IS NULL OR j.seq < closing)
GROUP BY ALL
