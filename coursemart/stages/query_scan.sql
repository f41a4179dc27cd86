SELECT m.courseid, m.enrol, count(*) AS enrolments
FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = e.enrolid
GROUP BY ALL
