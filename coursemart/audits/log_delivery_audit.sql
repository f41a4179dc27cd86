WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
              END AS doc
    FROM log_lines
), checked AS (
    SELECT *, TRY_CAST(doc ->> 'id' AS BIGINT) AS id,
           TRY_CAST(doc ->> 'timecreated' AS BIGINT) AS timecreated,
           id IS NOT NULL AND timecreated IS NOT NULL AND list_bool_and([
               (doc ->> field) IS NULL OR (json_type(doc, field) IN ('BIGINT', 'UBIGINT')
                                           AND TRY_CAST(doc ->> field AS BIGINT) IS NOT NULL)
               FOR field IN ['id', 'timecreated', 'contextlevel', 'contextinstanceid', 'courseid',
                             'userid']
           ]) AS valid
    FROM objects
), judged AS (
    SELECT *, valid AND line_id = min(line_id) OVER (PARTITION BY valid, id) AS accepted
    FROM checked
)
SELECT file_name, count(*) AS lines, count(*) FILTER (doc IS NULL) AS malformed,
       count(*) FILTER (doc IS NOT NULL AND NOT valid) AS invalid,
       count(*) FILTER (valid AND NOT accepted) AS repeated, count(*) FILTER (accepted) AS accepted,
       count(*) FILTER (judged.accepted AND received_at - timecreated > 3600) AS late,
       max(received_at - timecreated) FILTER (judged.accepted) AS max_delay_seconds
FROM judged
GROUP BY file_name
