-- Every user and date for which some dataset has a feature row. "basis" says which kind of dataset, and
-- "loaded_by" by when a fact must have arrived to count.
-- needs: training_cohort, user_milestones, app_transactions, consumer_purchases
SELECT
    'training' AS basis, user_id, t0, label, DATE '2024-01-01' AS purchases_from, NULL::TIMESTAMP AS loaded_by
FROM training_cohort
UNION ALL
SELECT 'equal_lookback', user_id, t0, label, (t0 - INTERVAL 4 MONTH)::DATE, NULL FROM training_cohort
UNION ALL
SELECT 'scoring', user_id, t0, 0, (t0 - INTERVAL 4 MONTH)::DATE AS window_start, NULL
FROM user_milestones, LATERAL (
    SELECT last_day(DATE '2024-10-01' + to_months(step)) AS t0 FROM range(12) AS months (step)
    UNION ALL SELECT DATE '2025-09-23'
)
WHERE registered_on BETWEEN window_start AND t0 AND (activated_on <= t0) IS NOT TRUE
UNION ALL
SELECT 'early_scoring', user_id, DATE '2025-09-30', 0, DATE '2025-05-30', TIMESTAMP '2025-10-01 12:00:00'
FROM user_milestones
WHERE registered_on BETWEEN DATE '2025-05-30' AND DATE '2025-09-30'
    AND user_id NOT IN (
        SELECT user_id FROM app_transactions
        WHERE activity_on <= DATE '2025-09-30' AND (loaded_at >= TIMESTAMP '2025-10-01 12:00:00') IS NOT TRUE
    )
UNION ALL
SELECT DISTINCT 'every_buyer', user_id, DATE '2025-09-30', 0, DATE '2025-05-30', NULL
FROM consumer_purchases
WHERE user_id IS NOT NULL AND tx_date BETWEEN DATE '2025-05-30' AND DATE '2025-09-29'
