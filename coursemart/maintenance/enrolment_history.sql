WITH steps AS (
    SELECT id, NULL::BIGINT AS change_id, NULL::BIGINT AS changed_at,
           [userid, enrolid, status, timestart, timeend] AS state
    FROM mdl_user_enrolments
    UNION
    SELECT id, change_id, changed_at,
           CASE WHEN op <> 'delete' THEN [userid, enrolid, status, timestart, timeend] END
    FROM enrolment_changes
), turns AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
SELECT id AS enrolment_id, (count(state) OVER in_order)::INT AS version, state[1] AS userid,
       state[2] AS enrolid, state[3] AS status, state[4] AS timestart, state[5] AS timeend,
       make_timestamp(changed_at * 1000000) AS valid_from,
       make_timestamp(lead(changed_at) OVER in_order * 1000000) AS valid_to,
       lead(changed_at) OVER in_order IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
