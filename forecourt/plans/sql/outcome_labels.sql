-- needs: app_transactions
SELECT user_id, 1 AS outcome FROM app_transactions WHERE activity_on <= DATE '2025-10-07'
EXCEPT
SELECT user_id, 1 FROM app_transactions WHERE activity_on < DATE '2025-10-01'
