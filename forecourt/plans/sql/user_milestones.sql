-- Every registered user with their registration and activation dates, where they have them.
-- needs: first_activation
SELECT user_id, registered_at::DATE AS registered_on, activated_on
FROM users LEFT JOIN first_activation USING (user_id)
