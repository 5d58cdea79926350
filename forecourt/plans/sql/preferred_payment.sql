-- needs: purchase_features
SELECT user_id, payment_method, method_tx_count, payment_group
FROM purchase_features
WHERE basis = 'training'
