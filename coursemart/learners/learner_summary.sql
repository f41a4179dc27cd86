WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
), enrolled AS (
    SELECT e.*, m.courseid, m.roleid
    FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
    WHERE e.userid IS NOT NULL AND m.courseid IS NOT NULL
), log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), favourites AS (
    SELECT userid, component AS top_component FROM log WHERE component IS NOT NULL
    GROUP BY userid, component
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, component) = 1
)
SELECT u.id AS user_id, username,
       (SELECT count(DISTINCT courseid) FROM enrolled e WHERE e.userid = u.id) AS courses,
       count(l.id) AS events, count(DISTINCT time::DATE) AS active_days,
       count(*) FILTER (component = 'mod_bigbluebuttonbn' AND action = 'joined')
           AS conference_joins,
       min(time) AS first_seen, max(time) AS last_seen, top_component
FROM active u
LEFT JOIN log l ON l.userid = u.id
LEFT JOIN favourites f ON f.userid = u.id
GROUP BY u.id, username, top_component
