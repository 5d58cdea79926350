-- needs: consumer_purchases
SELECT user_id, tx_id, tx_date, tx_at, category, site, payment_method, amount
FROM consumer_purchases
WHERE tx_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
