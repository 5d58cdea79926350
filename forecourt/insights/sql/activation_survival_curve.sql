-- needs: user_milestones
WITH spans AS (
    SELECT
        date_trunc('quarter', registered_on)::DATE AS cohort_quarter,
        greatest(least(activated_on, DATE '2025-09-30') - registered_on, 0)::INTEGER AS waited,
        count(*) AS leaving,
        count(*) FILTER (activated_on <= DATE '2025-09-30') AS activated
    FROM user_milestones
    WHERE registered_on <= DATE '2025-09-30'
    GROUP BY ALL
),
steps AS (
    SELECT step.cohort_quarter, step.waited AS duration_days, sum(later.leaving)::BIGINT AS at_risk, step.activated
    FROM spans AS step JOIN spans AS later ON later.cohort_quarter = step.cohort_quarter AND later.waited >= step.waited
    WHERE step.activated > 0
    GROUP BY ALL
)
SELECT
    *,
    1 - product(1 - activated / at_risk) OVER (PARTITION BY cohort_quarter ORDER BY duration_days) AS activated_share
FROM steps
