-- needs: purchase_features
SELECT user_id, payment_group
FROM purchase_features
WHERE basis = 'training'
