SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       date_diff('second', started_at, ended_at) AS duration_seconds, count(*) AS event_count,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'button_click') AS button_clicks,
       bool_or(event_type = 'logout') AS logged_out,
       first(page ORDER BY event_ts, event_id) AS entry_page,
       last(page ORDER BY event_ts, event_id) AS exit_page
FROM clean_app_events
WHERE session_id IS NOT NULL
GROUP BY user_id, session_id
