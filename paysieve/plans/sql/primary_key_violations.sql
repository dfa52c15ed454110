SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM parsed_users
    UNION ALL SELECT 'app_events', event_id FROM parsed_app_events
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
