-- needs: user_milestones, feature_rows
SELECT
    dataset,
    CASE
        WHEN registered_on IS NULL THEN 'no_registration'
        WHEN NOT in_range THEN 'outside_range'
        WHEN tx_count IS NULL THEN 'already_activated'
        ELSE ['no_transaction', 'one_transaction', 'eligible'][least(tx_count, 2) + 1]
    END AS status,
    count(*) AS user_count,
    count(*) FILTER (positive) AS positives
FROM (
    SELECT
        *, 'training' AS dataset, registered_on BETWEEN DATE '2024-01-01' AND DATE '2025-03-01' AS in_range,
        activated_on < DATE '2025-06-01' AS positive
    FROM user_milestones
    UNION ALL
    SELECT
        *, 'scoring', registered_on BETWEEN DATE '2025-05-30' AND DATE '2025-09-30',
        activated_on BETWEEN DATE '2025-10-01' AND DATE '2025-10-07'
    FROM user_milestones
)
LEFT JOIN (
    SELECT basis AS dataset, user_id, tx_count FROM feature_rows WHERE basis = 'training' OR t0 = DATE '2025-09-30'
) USING (dataset, user_id)
GROUP BY ALL
