WITH failures AS (
    SELECT ip, userid, (timecreated // 300 - unnest([0, 1])) * 300 AS starts
    FROM mdl_logstore_standard_log
    WHERE target = 'user_login' AND action = 'failed' AND ip IS NOT NULL
)
SELECT ip, make_timestamp(starts * 1000000) AS window_start, count(*) AS failures,
       count(DISTINCT userid) FILTER (userid > 0) AS accounts
FROM failures
GROUP BY ALL
HAVING count(*) >= 10
