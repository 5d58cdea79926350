-- needs: consumer_purchases
SELECT
    user_id, tx_date, category,
    count(*) AS purchase_rows,
    count(DISTINCT tx_id) AS tx_count,
    sum(coalesce(amount, 0)) AS spend,
    CASE
        WHEN max(loaded_at) >= DATE '2025-10-01' THEN 4
        WHEN max(loaded_at) >= DATE '2025-06-01' THEN 3
        WHEN max(loaded_at) >= DATE '2025-01-01' THEN 2
        ELSE 1
    END AS last_batch
FROM consumer_purchases
WHERE user_id IS NOT NULL AND tx_date IS NOT NULL
GROUP BY user_id, tx_date, category
