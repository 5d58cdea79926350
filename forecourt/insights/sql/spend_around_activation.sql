-- needs: training_cohort, consumer_purchases
SELECT
    user_id, t0,
    count(DISTINCT tx_id) FILTER (t0 - tx_date BETWEEN 1 AND 90) AS tx_before,
    count(DISTINCT tx_id) FILTER (tx_date - t0 BETWEEN 1 AND 90) AS tx_after,
    count(DISTINCT tx_id) FILTER (tx_date - t0 BETWEEN 1 AND 90 AND channel = 'APP') AS app_tx_after,
    coalesce(sum(amount) FILTER (t0 - tx_date BETWEEN 1 AND 90), 0) AS spend_before,
    coalesce(sum(amount) FILTER (tx_date - t0 BETWEEN 1 AND 90), 0) AS spend_after
FROM training_cohort LEFT JOIN consumer_purchases USING (user_id)
WHERE label = 1
GROUP BY user_id, t0
