WITH rooms AS (
    SELECT *, contextinstanceid AS room_id, make_timestamp(timecreated * 1000000) AS time,
           row_number() OVER (ORDER BY timecreated, id) AS seq
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND contextinstanceid IS NOT NULL
), joins AS (
    SELECT *, lead(timecreated) OVER in_order - timecreated AS pause
    FROM rooms
    WHERE action = 'joined' AND userid > 0
    WINDOW in_order AS (PARTITION BY room_id, userid ORDER BY seq)
)
SELECT CASE WHEN regexp_full_match(ip, '([0-9]{1,3}\.){3}[0-9]{1,3}')
            THEN split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2)
            WHEN ip LIKE '%:%' THEN 'ipv6' ELSE 'unknown' END AS network,
       origin, count(*) AS joins, count(DISTINCT userid) AS users,
       count(*) FILTER (pause BETWEEN 1 AND 3600) AS reconnects,
       reconnects / count(*) AS reconnect_rate
FROM joins
GROUP BY 1, 2
