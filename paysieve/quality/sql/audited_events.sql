-- Every raw event with its three defect flags.
SELECT *,
       user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users) AS orphan_user,
       event_type IS NULL AS missing_event_type,
       (date_trunc('month', event_ts) <> (FROM event_month)) IS TRUE AS out_of_window
FROM app_events
