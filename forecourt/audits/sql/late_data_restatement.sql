-- needs: model_rows, feature_names
WITH versions AS (
    SELECT * FROM model_rows WHERE basis IN ('scoring', 'early_scoring') AND t0 = DATE '2025-09-30'
),
differing AS (
    SELECT user_id, feature
    FROM (SELECT basis, user_id, COLUMNS(* EXCLUDE (basis, user_id, label, t0))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (shown FOR feature IN (COLUMNS(* EXCLUDE (basis, user_id))))
    GROUP BY user_id, feature
    HAVING count(DISTINCT [shown]) = 2
),
compared AS (
    SELECT
        user_id,
        max(tx_count) FILTER (basis = 'early_scoring') AS early_tx_count,
        max(tx_count) FILTER (basis = 'scoring') AS final_tx_count
    FROM versions
    GROUP BY user_id
)
SELECT
    user_id,
    CASE
        WHEN early_tx_count IS NULL THEN 'added'
        WHEN final_tx_count IS NULL THEN 'removed'
        ELSE 'changed'
    END AS status,
    changed_features, early_tx_count, final_tx_count
FROM compared
LEFT JOIN (
    SELECT user_id, string_agg(feature, ',' ORDER BY place) AS changed_features
    FROM differing JOIN feature_names USING (feature)
    GROUP BY user_id
) USING (user_id)
WHERE status != 'changed' OR changed_features IS NOT NULL
