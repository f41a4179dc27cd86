WITH rooms AS (
    SELECT *, contextinstanceid AS room_id, make_timestamp(timecreated * 1000000) AS time,
           row_number() OVER (ORDER BY timecreated, id) AS seq
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND contextinstanceid IS NOT NULL
), classes AS (
    SELECT DISTINCT room_id, time::DATE AS class_day FROM rooms WHERE action = 'created'
), people AS (
    SELECT c.room_id, class_day, userid,
           count(*) FILTER (action = 'joined' AND time::DATE = class_day) > 0 AS live,
           count(*) FILTER (action = 'viewed' AND target = 'recording') > 0 AS viewer
    FROM classes c
    LEFT JOIN rooms r
        ON r.room_id = c.room_id AND userid > 0 AND time::DATE BETWEEN class_day AND class_day + 6
    GROUP BY ALL
)
SELECT room_id, class_day, count(*) FILTER (live) AS live_users,
       count(*) FILTER (viewer AND NOT live) AS catch_up_users,
       count(*) FILTER (viewer AND live) AS rewatch_users
FROM people
GROUP BY ALL
