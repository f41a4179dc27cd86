WITH counters AS (
    SELECT *, 'monthly' AS type_stat FROM mdl_stats_user_monthly
    UNION ALL
    SELECT *, 'weekly' FROM mdl_stats_user_weekly
)
SELECT type_stat, timeend, count(*) AS counters, epoch(DATE '2024-06-29' - 180)::BIGINT AS cutoff,
       timeend > cutoff AS in_window
FROM counters
GROUP BY type_stat, timeend
