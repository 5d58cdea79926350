-- needs: scoped_transactions, training_cohort
SELECT user_id, t0, tx_id, tx_date, tx_at, category, site, payment_method, amount
FROM scoped_transactions JOIN training_cohort USING (user_id)
WHERE tx_date < t0
