-- needs: user_milestones, first_activation, consumer_purchases
WITH weeks AS (
    SELECT DATE '2024-10-08' + 7 * step::INTEGER AS as_of, as_of - INTERVAL 4 MONTH AS window_start
    FROM range(52) AS steps (step)
),
members AS (
    SELECT
        as_of, user_id, activated_on,
        count(DISTINCT tx_id) FILTER (tx_date >= window_start AND tx_date < as_of) AS ids
    FROM weeks
    JOIN user_milestones ON registered_on BETWEEN window_start AND as_of AND (activated_on <= as_of) IS NOT TRUE
    LEFT JOIN consumer_purchases USING (user_id)
    GROUP BY as_of, user_id, activated_on
),
counts AS (
    SELECT
        as_of,
        count(user_id) AS cohort_users,
        count(*) FILTER (ids >= 2) AS eligible_users,
        (SELECT count(*) FROM first_activation AS anyone WHERE anyone.activated_on - as_of BETWEEN 1 AND 7)
            AS all_activations,
        count(*) FILTER (ids >= 2 AND activated_on - as_of <= 7) AS eligible_activations
    FROM weeks LEFT JOIN members USING (as_of)
    GROUP BY as_of
)
SELECT
    *,
    eligible_activations / nullif(eligible_users, 0) AS base_rate,
    eligible_activations / nullif(all_activations, 0) AS coverage
FROM counts
