-- needs: user_emails, user_milestones, consumer_purchases, points_movements
WITH send_days AS (
    SELECT DISTINCT user_id, event_on AS t0, if(activated_on - event_on <= 7, 1, 0) AS outcome
    FROM user_emails JOIN user_milestones USING (user_id)
    WHERE kind = 'sent' AND event_on IS NOT NULL AND (activated_on <= event_on) IS NOT TRUE
),
bought AS (
    SELECT
        user_id, t0,
        count(DISTINCT tx_id) FILTER (tx_date > t0 - to_months(1)) AS tx_1m,
        count(DISTINCT tx_id) FILTER (tx_date > t0 - to_months(3)) AS tx_3m,
        sum(amount) FILTER (tx_date > t0 - to_months(3)) AS spend_3m,
        min(t0 - tx_date)::INTEGER AS days_since_purchase
    FROM send_days JOIN consumer_purchases USING (user_id)
    WHERE tx_date < t0
    GROUP BY user_id, t0
),
balances AS (
    SELECT user_id, t0, sum(amount) AS points
    FROM send_days JOIN points_movements USING (user_id)
    WHERE entry_date < t0
    GROUP BY user_id, t0
)
SELECT
    user_id, t0, coalesce(tx_1m, 0) AS tx_1m, coalesce(tx_3m, 0) AS tx_3m,
    coalesce(spend_3m, 0) AS spend_3m, coalesce(points, 0) AS points, days_since_purchase, outcome
FROM send_days LEFT JOIN bought USING (user_id, t0) LEFT JOIN balances USING (user_id, t0)
