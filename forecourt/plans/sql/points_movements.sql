-- Points movements that have a user id, dated or not.
-- needs: user_keys
SELECT user_id, entry_date, amount, loaded_at
FROM points_ledger JOIN user_keys USING (user_key)
WHERE user_id IS NOT NULL
