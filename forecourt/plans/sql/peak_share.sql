-- needs: purchase_features
SELECT user_id, peak_share
FROM purchase_features
WHERE basis = 'training'
