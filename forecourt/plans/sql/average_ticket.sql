-- needs: purchase_features
SELECT user_id, ticket_fuel, ticket_store
FROM purchase_features
WHERE basis = 'training'
