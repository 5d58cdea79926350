-- needs: consumer_purchases
SELECT user_id, user_key, tx_date, (tx_date - max(tx_date) OVER earlier_rows)::INTEGER AS gap_days
FROM consumer_purchases
WHERE user_id IS NOT NULL AND tx_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
WINDOW earlier_rows AS (PARTITION BY user_key ORDER BY tx_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
