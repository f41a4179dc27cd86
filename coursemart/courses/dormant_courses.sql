WITH uses AS (
    SELECT courseid, max(timecreated) AS latest
    FROM mdl_logstore_standard_log WHERE userid > 0 GROUP BY ALL
)
SELECT c.id AS course_id, fullname AS course_name, category,
       make_timestamp(latest * 1000000) AS last_used,
       (SELECT count(*) FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
        WHERE m.courseid = c.id) AS enrolments
FROM mdl_course c LEFT JOIN uses ON uses.courseid = c.id
WHERE (timecreated IS NULL OR timecreated <= 1704067200)
  AND (startdate IS NULL OR startdate <= 1704067200)
  AND (latest IS NULL OR latest <= 1704067200)
