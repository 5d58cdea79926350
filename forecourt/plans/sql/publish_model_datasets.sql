-- needs: training_set, scoring_set, outcome_labels
SELECT
    'training_set' AS dataset, count(*) AS row_count, 25 AS column_count, count(*) FILTER (label = 1) AS positives,
    min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM training_set
UNION ALL
SELECT 'scoring_set', count(*), 24, count(*) FILTER (label = 1), min(user_id), max(user_id) FROM scoring_set
UNION ALL
SELECT 'outcome_labels', count(*), 2, count(*) FILTER (outcome = 1), min(user_id), max(user_id) FROM outcome_labels
