-- The unchecked transactions, typed, with the outcome of each load check.
WITH fields AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM transactions_csv
),
typed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(sender_user_id, '^[+-]?\d+$') AS BIGINT) AS sender_user_id,
        try_cast(regexp_extract(receiver_user_id, '^[+-]?\d+$') AS BIGINT) AS receiver_user_id,
        CASE WHEN amount SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
              AND isfinite(try_cast(amount AS DOUBLE)) THEN amount::DOUBLE END AS amount,
        try_cast(left(regexp_extract(created_at,
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$'), 19) AS TIMESTAMP)
            AS created_at),
        list_count([sender_user_id, receiver_user_id, nullif(lower(amount), 'nan')]) AS filled
    FROM fields
),
known AS (SELECT user_id FROM parsed_users WHERE user_id IS NOT NULL)
SELECT * EXCLUDE (filled),
       list_count([sender_user_id, receiver_user_id, amount]) < filled AS bad_number,
       sender_user_id IS NOT NULL AND sender_user_id NOT IN (FROM known)
           OR receiver_user_id IS NOT NULL AND receiver_user_id NOT IN (FROM known) AS unknown_user
FROM typed
