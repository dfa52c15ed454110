-- The unchecked events, typed, with the outcome of each load check.
WITH fields AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM app_events_csv
),
typed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(user_id, '^[+-]?\d+$') AS BIGINT) AS user_id,
        try_cast(left(regexp_extract(event_ts,
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$'), 19) AS TIMESTAMP)
            AS event_ts),
        user_id IS NOT NULL AS filled
    FROM fields
)
SELECT * EXCLUDE (filled), filled AND user_id IS NULL AS bad_number,
       event_id IS NULL AS missing_key,
       count(event_id) OVER (PARTITION BY event_id) > 1 AS repeated_key
FROM typed
