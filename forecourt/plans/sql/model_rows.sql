-- The feature rows of users with enough transactions for the model.
-- needs: feature_rows
SELECT * FROM feature_rows WHERE tx_count >= 2
