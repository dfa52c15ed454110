SELECT * FROM app_events
WHERE event_type IS NOT NULL
  AND user_id IN (SELECT user_id FROM clean_users)
  AND date_trunc('month', event_ts) = (FROM event_month)
