SELECT event_id,
       min(event_id) OVER (
           PARTITION BY user_id, event_type, event_ts, session_id, page, button_id, device, os, ip
       ) AS original_event_id,
       user_id, event_type, event_ts
FROM app_events
WHERE event_ts IS NOT NULL
QUALIFY event_id <> original_event_id
