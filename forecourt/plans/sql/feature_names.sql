-- The model's features with their place in a dataset.
SELECT * FROM unnest([
    'payment_group', 'points', 'tx_count', 'tx_fuel', 'tx_store', 'tx_1m', 'tx_3m', 'tx_6m', 'spend', 'spend_fuel',
    'spend_store', 'ticket_fuel', 'ticket_store', 'emails_sent', 'emails_opened', 'mean_gap_days', 'weekend_share',
    'peak_share', 'cross_sell', 'saw_catalog', 'saw_promo', 'saw_coupon'
]) WITH ORDINALITY AS names (feature, place)
