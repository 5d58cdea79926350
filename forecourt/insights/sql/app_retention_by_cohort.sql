-- needs: app_transactions, first_activation
WITH starters AS (
    SELECT
        user_id, date_trunc('month', activated_on)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM first_activation
)
SELECT
    cohort_month, date_diff('month', cohort_month, activity_on)::INTEGER AS months_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM app_transactions JOIN starters USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
