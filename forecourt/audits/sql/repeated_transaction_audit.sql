-- needs: consumer_purchases
WITH all_rows AS (
    SELECT tx_id, count(*) AS row_count, sum(coalesce(amount, 0)) AS total FROM consumer_purchases GROUP BY tx_id
)
SELECT
    tx_id, row_count,
    count(*) AS version_count,
    count(DISTINCT user_id) AS user_count,
    CASE
        WHEN version_count = 1 THEN 'copy'
        WHEN user_count > 1 THEN 'shared'
        WHEN bool_or(amount > 0) AND bool_or(amount < 0) THEN 'reversal'
        WHEN count(DISTINCT payment_method) > 1 THEN 'split'
        ELSE 'other'
    END AS kind,
    total - sum(coalesce(amount, 0)) AS repeated_amount
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM consumer_purchases) JOIN all_rows USING (tx_id)
WHERE row_count >= 2
GROUP BY tx_id, row_count, total
