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
SELECT id, timecreated, doc ->> 'component' AS component, doc ->> 'eventname' AS eventname,
       (doc ->> 'contextlevel')::BIGINT AS contextlevel,
       (doc ->> 'contextinstanceid')::BIGINT AS contextinstanceid,
       doc ->> 'action' AS action, doc ->> 'target' AS target, doc ->> 'crud' AS crud,
       doc ->> 'origin' AS origin, doc ->> 'ip' AS ip, (doc ->> 'courseid')::BIGINT AS courseid,
       (doc ->> 'userid')::BIGINT AS userid, doc ->> 'other' AS other, line_id
FROM judged
WHERE accepted AND id NOT IN (SELECT id FROM mdl_logstore_standard_log)
