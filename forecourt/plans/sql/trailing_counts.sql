-- needs: purchase_features
SELECT user_id, tx_1m, tx_3m, tx_6m
FROM purchase_features
WHERE basis = 'training'
