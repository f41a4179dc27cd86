WITH weeks AS (
    SELECT courseid, timeend, coalesce(sum(statsreads), 0)::BIGINT AS statsreads
    FROM mdl_stats_user_weekly
    WHERE stattype = 'activity' AND courseid IS NOT NULL AND timeend IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT courseid, median(statsreads) AS median_reads FROM weeks GROUP BY ALL HAVING count(*) >= 8
), spreads AS (
    SELECT courseid, median_reads, median(abs(statsreads - median_reads)) AS median_deviation
    FROM weeks JOIN levels USING (courseid)
    GROUP BY ALL
)
SELECT courseid, make_timestamp(timeend * 1000000) AS timeend, statsreads, median_reads,
       median_deviation, (statsreads - median_reads) / median_deviation AS score
FROM weeks JOIN spreads USING (courseid)
WHERE median_deviation > 0 AND abs(statsreads - median_reads) > 5 * median_deviation
