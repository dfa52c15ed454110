-- The unchecked users, typed, with the outcome of each load check.
WITH fields AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM users_csv
),
typed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(user_id, '^[+-]?\d+$') AS BIGINT) AS user_id,
        try_cast(left(regexp_extract(signup_at,
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$'), 19) AS TIMESTAMP)
            AS signup_at),
        user_id IS NULL AS missing_key
    FROM fields
)
SELECT *, user_id IS NULL AND NOT missing_key AS bad_number,
       count(user_id) OVER (PARTITION BY user_id) > 1 AS repeated_key
FROM typed
