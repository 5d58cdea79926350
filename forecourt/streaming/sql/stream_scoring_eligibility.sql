-- needs: scoring_cohort, consumer_purchases
SELECT user_id, min(first_day) AS first_purchase_on, list(first_day ORDER BY first_day)[2] AS eligible_on
FROM (
    SELECT user_id, tx_id, min(tx_date) AS first_day
    FROM consumer_purchases JOIN scoring_cohort USING (user_id)
    WHERE tx_id IS NOT NULL AND tx_date BETWEEN DATE '2025-05-30' AND DATE '2025-09-29'
    GROUP BY user_id, tx_id
)
GROUP BY user_id
HAVING count(*) >= 2
