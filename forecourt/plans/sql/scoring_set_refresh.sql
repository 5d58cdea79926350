-- needs: model_rows, scoring_set, user_milestones
WITH earlier AS (SELECT * EXCLUDE (basis, t0) FROM model_rows WHERE basis = 'scoring' AND t0 = DATE '2025-09-23')
SELECT
    user_id,
    CASE
        WHEN earlier.tx_count IS NULL THEN 'insert'
        WHEN scoring_set.tx_count IS NULL THEN 'delete'
        WHEN user_id IN (SELECT user_id FROM (FROM earlier INTERSECT FROM scoring_set)) THEN 'keep'
        ELSE 'update'
    END AS action,
    CASE
        WHEN scoring_set.tx_count IS NOT NULL THEN NULL
        WHEN activated_on <= DATE '2025-09-30' THEN 'activated'
        WHEN registered_on < DATE '2025-05-30' THEN 'aged_out'
        ELSE 'too_few_purchases'
    END AS delete_reason,
    earlier.tx_count AS old_tx_count,
    scoring_set.tx_count AS new_tx_count
FROM earlier FULL JOIN scoring_set USING (user_id) JOIN user_milestones USING (user_id)
