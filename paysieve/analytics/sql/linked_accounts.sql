WITH RECURSIVE tokens (user_id, kind, token) AS (
    SELECT user_id, 'email', translate(
        regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM app_users
    UNION
    SELECT user_id, 'session', session_id FROM app_events SEMI JOIN app_users USING (user_id)
),
links AS (
    SELECT x.user_id AS a, y.user_id AS b
    FROM tokens x JOIN tokens y USING (kind, token)
    WHERE token NOT SIMILAR TO '[\t-\r\x85\pZ]*'
),
lowest (user_id, cluster_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM app_users
    UNION ALL (
        SELECT b, min(changed.cluster_id)
        FROM lowest changed
        JOIN links ON a = changed.user_id
        JOIN recurring.lowest known ON known.user_id = b
        WHERE changed.cluster_id < known.cluster_id
        GROUP BY b
    )
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lowest
