WITH repeats AS (
    SELECT * FROM duplicate_transaction_ids WHERE transaction_id NOT SIMILAR TO '[\t-\r\x85\pZ]*'
)
SELECT
    (SELECT count(*) FROM app_users WHERE coalesce(email, '') SIMILAR TO '[\t-\r\x85\pZ]*')
        AS users_missing_email,
    (SELECT count(*) - count(signup_at) FROM app_users) AS users_missing_signup_at,
    (SELECT count(*) - count(amount) FROM p2p_transactions) AS transactions_missing_amount,
    (SELECT count(*) FROM repeats) AS transactions_duplicate_distinct_ids,
    (SELECT coalesce(sum(row_count), 0)::BIGINT FROM repeats) AS transactions_duplicate_rows_total,
    (SELECT coalesce(sum(row_count - 1), 0)::BIGINT FROM repeats)
        AS transactions_duplicate_extra_rows,
    (SELECT count(*) FROM transactions_before_signup)
        AS transactions_before_signup_or_unknown_signup,
    (SELECT count(*) FROM app_events WHERE coalesce(event_type, '') SIMILAR TO '[\t-\r\x85\pZ]*')
        AS events_missing_event_type,
    (SELECT count(*) FROM audited_events WHERE orphan_user) AS events_orphan_user_id,
    (SELECT count(*) FROM app_events WHERE strftime(event_ts, '%Y-%m') <> '2026-01')
        AS events_out_of_window
