WITH enrolled AS (
    SELECT e.*, m.courseid, m.roleid
    FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
    WHERE e.userid IS NOT NULL AND m.courseid IS NOT NULL
), starts AS (
    SELECT courseid, userid, min(timestart) AS start
    FROM enrolled WHERE userid > 0 AND timestart > 0 GROUP BY ALL
), delays AS (
    SELECT s.courseid, s.userid, min(l.timecreated - start) AS delay
    FROM starts s
    LEFT JOIN mdl_logstore_standard_log l
        ON l.courseid = s.courseid AND l.userid = s.userid AND l.timecreated >= start
    GROUP BY ALL
)
SELECT courseid AS course_id, count(*) AS enrolled, count(delay) AS started,
       list(delay ORDER BY delay)[ceil(0.5 * count(delay))::BIGINT] AS median_delay,
       list(delay ORDER BY delay)[ceil(0.9 * count(delay))::BIGINT] AS p90_delay
FROM delays
GROUP BY courseid
