-- needs: scoring_set, outcome_labels
SELECT user_id, (user_id IN (SELECT user_id FROM outcome_labels))::INTEGER AS outcome, * EXCLUDE (user_id, label)
FROM scoring_set
