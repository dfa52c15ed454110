WITH sessions AS (
    SELECT max(1 + (v.user_id IS NOT NULL)::INTEGER + (c.user_id IS NOT NULL)::INTEGER
                 + (p.transaction_id IS NOT NULL)::INTEGER) AS furthest
    FROM clean_app_events l
    LEFT JOIN clean_app_events v ON v.user_id = l.user_id AND v.session_id = l.session_id
        AND v.event_type = 'page_view' AND v.event_ts >= l.event_ts
    LEFT JOIN clean_app_events c ON c.user_id = v.user_id AND c.session_id = v.session_id
        AND c.event_type = 'button_click' AND c.event_ts >= v.event_ts
    LEFT JOIN payments p ON p.sender_user_id = c.user_id
        AND p.created_at BETWEEN c.event_ts AND c.event_ts + INTERVAL 600 SECOND
    WHERE l.event_type = 'login' AND l.session_id IS NOT NULL
    GROUP BY l.user_id, l.session_id
),
steps AS (
    SELECT step, step_name, (SELECT count(*) FROM sessions WHERE furthest >= step) AS session_count
    FROM (VALUES (1, 'login'), (2, 'page_view'), (3, 'button_click'), (4, 'payment'))
        names (step, step_name)
)
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY step), 0) AS conversion
FROM steps
