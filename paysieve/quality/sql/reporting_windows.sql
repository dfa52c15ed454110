WITH months (source, window_start) AS (VALUES
    ('configured', DATE '2026-01-01'),
    ('raw', (FROM event_month)),
    ('clean', (SELECT date_trunc('month', min(created_at))::DATE FROM clean_transactions))
),
dated AS (SELECT date_trunc('month', event_ts) AS month FROM app_events)
SELECT source, window_start, last_day(window_start) + 1 AS window_end,
       (SELECT count(*) FROM dated WHERE month < window_start) AS events_before,
       (SELECT count(*) FROM dated WHERE month = window_start) AS events_inside,
       (SELECT count(*) FROM dated WHERE month > window_start) AS events_after
FROM months
