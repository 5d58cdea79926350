-- needs: purchase_features
SELECT user_id, category_count, cross_sell
FROM purchase_features
WHERE basis = 'training'
