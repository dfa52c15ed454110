SELECT *, email IS NULL AS missing_email, signup_at IS NULL AS missing_signup_at
FROM app_users
WHERE missing_email OR missing_signup_at
