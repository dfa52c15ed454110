SELECT anomaly, bad_rows::BIGINT AS bad_rows, distinct_ids::BIGINT AS distinct_ids
FROM (VALUES
    ('users_missing_email', (SELECT count(*) - count(email) FROM app_users), NULL),
    ('users_missing_signup_at', (SELECT count(*) - count(signup_at) FROM app_users), NULL),
    ('transactions_before_signup_or_unknown_signup',
        (SELECT count(*) FROM transactions_before_signup), NULL),
    ('transactions_duplicate_transaction_id',
        (SELECT coalesce(sum(row_count), 0) FROM duplicate_transaction_ids),
        (SELECT count(*) FROM duplicate_transaction_ids)),
    ('transactions_missing_amount', (SELECT count(*) - count(amount) FROM p2p_transactions), NULL),
    ('app_events_orphan_user_id', (SELECT count(*) FROM audited_events WHERE orphan_user), NULL),
    ('app_events_missing_event_type', (SELECT count(*) - count(event_type) FROM app_events), NULL),
    ('app_events_out_of_intended_month_window',
        (SELECT count(*) FROM audited_events WHERE out_of_window), NULL)
) lines (anomaly, bad_rows, distinct_ids)
