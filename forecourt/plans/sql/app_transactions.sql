-- App transactions that have a user id and a time.
-- needs: user_keys
SELECT user_id, activity_at, activity_at::DATE AS activity_on, loaded_at
FROM app_activity JOIN user_keys USING (user_key)
WHERE user_id IS NOT NULL AND activity_at IS NOT NULL
