WITH counters AS (UNPIVOT (FROM anomaly_profile) ON COLUMNS(*) INTO NAME counter VALUE observed),
expected (counter, rate, table_rows) AS (VALUES
    ('users_missing_email', 0.01, (SELECT count(*) FROM app_users)),
    ('users_missing_signup_at', 0.01, (SELECT count(*) FROM app_users)),
    ('transactions_before_signup_or_unknown_signup', 0.02, (SELECT count(*) FROM p2p_transactions)),
    ('transactions_duplicate_extra_rows', 0.01, (SELECT count(*) FROM p2p_transactions)),
    ('transactions_missing_amount', 0.01, (SELECT count(*) FROM p2p_transactions)),
    ('events_orphan_user_id', 0.01, (SELECT count(*) FROM app_events)),
    ('events_missing_event_type', 0.005, (SELECT count(*) FROM app_events)),
    ('events_out_of_window', 0.01, (SELECT count(*) FROM app_events))
)
SELECT replace(counter, 'extra_rows', 'rows_target') AS anomaly, rate::DOUBLE AS rate, table_rows,
       greatest(1, floor(table_rows * rate))::BIGINT AS target, observed
FROM expected JOIN counters USING (counter)
