WITH weeks AS (
    SELECT DATE '2024-01-08' + 7 * number::INT AS week_end FROM range(26) AS numbers(number)
), totals AS (
    SELECT courseid, week_end, sum(statsreads) AS reads
    FROM mdl_stats_user_weekly
    JOIN weeks ON epoch(week_end) >= timeend AND epoch(week_end) < timeend + 604800
    WHERE stattype = 'activity' AND courseid IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT courseid, unnest(ARRAY(SELECT week_end FROM weeks)) AS week_end FROM totals
), series AS (
    SELECT courseid, week_end, coalesce(reads, 0)::BIGINT AS statsreads
    FROM grid LEFT JOIN totals USING (courseid, week_end)
)
SELECT *, statsreads - lag(statsreads) OVER in_order AS change,
       avg(statsreads) OVER (in_order ROWS 3 PRECEDING) AS moving_average,
       (sum(statsreads) OVER in_order)::BIGINT AS running_reads
FROM series
WINDOW in_order AS (PARTITION BY courseid ORDER BY week_end)
