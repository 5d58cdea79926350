-- needs: consumer_purchases, points_movements, user_emails, user_views, app_transactions
SELECT
    user_id, fact_date,
    count(DISTINCT tx_id) AS tx_count,
    sum(coalesce(paid, 0)) AS spend,
    sum(coalesce(points, 0)) AS net_points,
    count(*) FILTER (kind = 'sent') AS emails_sent,
    count(*) FILTER (kind = 'open') AS emails_opened,
    count(*) FILTER (kind = 'view') AS app_views,
    count(*) FILTER (kind = 'app') AS app_transactions
FROM (
    SELECT user_id, tx_date AS fact_date, tx_id, amount AS paid FROM consumer_purchases
    UNION ALL BY NAME SELECT user_id, entry_date AS fact_date, amount AS points FROM points_movements
    UNION ALL BY NAME SELECT user_id, event_on AS fact_date, kind FROM user_emails
    UNION ALL BY NAME SELECT user_id, event_date AS fact_date, 'view' AS kind FROM user_views
    UNION ALL BY NAME SELECT user_id, activity_on AS fact_date, 'app' AS kind FROM app_transactions
)
JOIN users USING (user_id)
WHERE fact_date IS NOT NULL
GROUP BY user_id, fact_date
