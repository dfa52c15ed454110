SELECT event_id, user_id, event_type, event_ts, orphan_user, missing_event_type, out_of_window
FROM audited_events
WHERE orphan_user OR missing_event_type OR out_of_window
