SELECT *, 'weekly' AS type_stat FROM mdl_stats_user_weekly
