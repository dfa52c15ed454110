SELECT * FROM app_users WHERE signup_at IS NOT NULL
