-- needs: consumer_purchases, first_activation, payment_labels
SELECT
    date_trunc('month', tx_date)::DATE AS tx_month,
    if(activated_on <= tx_date, 1, 0) AS activated,
    coalesce(label_group, payment_method, 'UNKNOWN') AS payment_group,
    count(DISTINCT tx_id) AS tx_count,
    count(DISTINCT user_id) AS user_count,
    sum(coalesce(amount, 0)) AS spend,
    tx_count / nullif(sum(tx_count) OVER (PARTITION BY tx_month, activated), 0) AS tx_share
FROM consumer_purchases LEFT JOIN first_activation USING (user_id) LEFT JOIN payment_labels USING (payment_method)
WHERE user_id IS NOT NULL AND tx_date IS NOT NULL
GROUP BY tx_month, activated, payment_group
