SELECT DISTINCT ON (transaction_id)
       transaction_id, sender_user_id, event_id, button_id, device,
       date_diff('second', event_ts, created_at) AS lag_seconds
FROM payments
LEFT JOIN clean_app_events ON user_id = sender_user_id AND event_type = 'button_click'
    AND event_ts BETWEEN created_at - INTERVAL 600 SECOND AND created_at
ORDER BY event_ts DESC, event_id
