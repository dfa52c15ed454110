WITH filled AS (
    SELECT 'users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM app_users
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM p2p_transactions
    UNION ALL BY NAME
    SELECT 'app_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM app_events
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count,
       null_count / nullif(row_count, 0) AS null_rate
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)))
