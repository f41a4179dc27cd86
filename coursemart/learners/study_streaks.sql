WITH log AS (
    SELECT *, make_timestamp(timecreated * 1000000) AS time FROM mdl_logstore_standard_log
), days AS (
    SELECT DISTINCT userid, time::DATE AS day
    FROM log WHERE userid > 0 AND courseid > 0 AND time < DATE '2024-06-29'
), starts AS (
    SELECT * FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM days eve WHERE eve.userid = d.userid AND eve.day = d.day - 1)
)
SELECT d.userid AS user_id, count(*) AS study_days, count(DISTINCT s.day) AS streaks,
       max(d.day - s.day + 1) AS longest_days,
       max(if(d.day = DATE '2024-06-28', d.day - s.day + 1, 0)) AS current_days
FROM days d ASOF JOIN starts s ON s.userid = d.userid AND d.day >= s.day
GROUP BY ALL
