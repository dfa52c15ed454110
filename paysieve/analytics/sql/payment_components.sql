WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([sender_user_id, receiver_user_id]) AS a,
                    unnest([receiver_user_id, sender_user_id]) AS b
    FROM payments
),
lowest (user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL (
        SELECT b, min(changed.component_id)
        FROM lowest changed
        JOIN links ON a = changed.user_id
        JOIN recurring.lowest known ON known.user_id = b
        WHERE changed.component_id < known.component_id
        GROUP BY b
    )
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
