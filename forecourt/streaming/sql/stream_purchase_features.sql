-- needs: feature_rows
SELECT
    user_id, payment_group, tx_count, tx_fuel, tx_store, tx_1m, tx_3m, spend, mean_gap_days, weekend_share,
    peak_share, cross_sell
FROM feature_rows
WHERE basis = 'every_buyer'
