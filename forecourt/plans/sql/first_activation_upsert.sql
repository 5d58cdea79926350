-- needs: app_transactions
SELECT
    user_id,
    min(activity_on) AS activated_on,
    min(batch) AS inserted_batch,
    first(batch ORDER BY activity_on, batch) AS updated_batch
FROM (
    SELECT *, CASE
        WHEN loaded_at >= DATE '2025-10-01' THEN 4
        WHEN loaded_at >= DATE '2025-06-01' THEN 3
        WHEN loaded_at >= DATE '2025-01-01' THEN 2
        ELSE 1
    END AS batch
    FROM app_transactions
)
GROUP BY user_id
