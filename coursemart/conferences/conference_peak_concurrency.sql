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
), by_day AS (
    SELECT *, unnest(generate_series(joined_at // 86400, (left_at - 1) // 86400)) AS number
    FROM stays WHERE left_at > joined_at
), moments AS (
    SELECT a.number, a.id, greatest(a.joined_at, a.number * 86400) AS moment, count(*) AS open
    FROM by_day a
    JOIN by_day b ON b.number = a.number
                 AND greatest(a.joined_at, a.number * 86400) BETWEEN b.joined_at AND b.left_at - 1
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + number::INT AS day, count(*) AS connections, max(open) AS peak,
       make_timestamp(first(moment ORDER BY open DESC, moment) * 1000000) AS peak_at
FROM moments
GROUP BY number
