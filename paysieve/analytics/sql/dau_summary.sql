SELECT min(date) AS month_start, max(date) AS month_end,
       avg(dau) AS mean_daily_dau, median(dau) AS median_daily_dau
FROM daily_active_users
