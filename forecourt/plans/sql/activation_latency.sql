-- needs: training_cohort, scoring_cohort
SELECT *, (t0 - registered_on)::INTEGER AS days_to_t0
FROM (
    SELECT 'training' AS cohort, user_id, label, registered_on, t0 FROM training_cohort
    UNION ALL SELECT 'scoring', user_id, 0, registered_on, t0 FROM scoring_cohort
)
