-- needs: app_transactions
SELECT user_id, min(activity_on) AS activated_on FROM app_transactions GROUP BY user_id
