-- One row per user and numeric feature of the training and scoring sets, nulls included.
-- needs: training_set, scoring_set
SELECT * FROM (
    SELECT population, user_id, label, COLUMNS(* EXCLUDE (population, user_id, label, payment_group))::DOUBLE
    FROM (
        SELECT * EXCLUDE (t0), 'train_' || label AS population FROM training_set
        UNION ALL SELECT *, 'score' FROM scoring_set
    )
)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (population, user_id, label))))
