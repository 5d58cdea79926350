-- needs: purchase_features
SELECT user_id, gap_count, mean_gap_days
FROM purchase_features
WHERE basis = 'training'
