WITH rooms AS (
    SELECT *, contextinstanceid AS room_id, make_timestamp(timecreated * 1000000) AS time,
           row_number() OVER (ORDER BY timecreated, id) AS seq
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND contextinstanceid IS NOT NULL
), stays AS (
    SELECT j.id, j.room_id, j.courseid, j.userid, j.timecreated AS joined_at,
           coalesce(min(c.timecreated), j.timecreated + 14400) AS left_at,
           coalesce(arg_min(c.action, c.seq), 'timeout') AS end_reason
    FROM (SELECT * FROM rooms WHERE action = 'joined' AND userid > 0) j
    LEFT JOIN rooms c
        ON c.room_id = j.room_id AND c.seq > j.seq AND c.timecreated <= j.timecreated + 14400
        AND (c.action = 'ended' OR (c.userid = j.userid AND c.action IN ('left', 'joined')))
    GROUP BY j.id, j.room_id, j.courseid, j.userid, j.timecreated
)
SELECT id AS join_id, room_id, courseid AS course_id, userid AS user_id,
       make_timestamp(s.joined_at * 1000000) AS joined_at,
       make_timestamp(s.left_at * 1000000) AS left_at,
       s.left_at - s.joined_at AS seconds, end_reason
FROM stays s
