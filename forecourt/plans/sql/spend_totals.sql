-- needs: purchase_features
SELECT user_id, spend, spend_fuel, spend_store
FROM purchase_features
WHERE basis = 'training'
