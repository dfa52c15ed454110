WITH merged AS (
    SELECT user_id, coalesce(l.first_name, u.first_name) AS first_name,
           coalesce(l.last_name, u.last_name) AS last_name, coalesce(l.email, u.email) AS email,
           coalesce(l.country, u.country) AS country,
           coalesce(l.signup_at, u.signup_at) AS signup_at
    FROM app_users u FULL JOIN late_users l USING (user_id)
)
SELECT merged.*,
       CASE WHEN earlier.user_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged LEFT JOIN app_users earlier ON earlier.user_id = merged.user_id
