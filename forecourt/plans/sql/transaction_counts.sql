-- needs: purchase_features
SELECT user_id, tx_count, tx_fuel, tx_store, tx_1m, tx_3m, tx_6m, category_count, cross_sell
FROM purchase_features
WHERE basis = 'training'
