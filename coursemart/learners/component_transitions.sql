WITH steps AS (
    SELECT userid, component AS from_component, lead(component) OVER in_order AS to_component,
           lead(timecreated) OVER in_order - timecreated AS pause
    FROM mdl_logstore_standard_log
    WHERE userid > 0 AND component IS NOT NULL
    WINDOW in_order AS (PARTITION BY userid ORDER BY timecreated, id)
)
SELECT from_component, to_component, count(*) AS transitions, count(DISTINCT userid) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_component) AS probability,
       avg(pause) AS mean_seconds
FROM steps
WHERE pause <= 1800
GROUP BY from_component, to_component
