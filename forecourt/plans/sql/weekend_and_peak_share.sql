-- needs: purchase_features
SELECT user_id, weekend_share, peak_share
FROM purchase_features
WHERE basis = 'training'
