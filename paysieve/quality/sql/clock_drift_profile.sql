SELECT device,
       (event_ts::DATE - (SELECT if(event_ts < first_day, first_day, last_day(first_day))
                          FROM event_month))::INTEGER AS days_outside,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM audited_events
WHERE out_of_window
GROUP BY 1, 2
