WITH enrolled AS (
    SELECT e.*, m.courseid, m.roleid
    FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
    WHERE e.userid IS NOT NULL AND m.courseid IS NOT NULL
), days AS (
    SELECT DATE '2024-01-02' + number::INT AS day FROM range(180) AS numbers(number)
)
SELECT courseid AS course_id, day, count(DISTINCT userid) AS headcount
FROM enrolled
JOIN days ON (timestart IS NULL OR timestart <= epoch(day))
         AND (timeend IS NULL OR timeend = 0 OR timeend > epoch(day))
WHERE status = 0
GROUP BY ALL
