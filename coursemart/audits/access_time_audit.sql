WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
)
SELECT u.id AS user_id, make_timestamp(nullif(lastaccess, 0) * 1000000) AS last_access,
       make_timestamp(max(l.timecreated) * 1000000) AS last_event,
       date_diff('second', last_access, last_event) AS seconds_behind
FROM active u JOIN mdl_logstore_standard_log l ON l.userid = u.id
GROUP BY u.id, lastaccess
HAVING last_access IS NULL OR seconds_behind > 0
