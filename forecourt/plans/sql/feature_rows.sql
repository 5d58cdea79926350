-- The full feature row, with defaults, for every anchor.
-- needs: anchors, purchase_features, engagement_features
SELECT
    basis, user_id, label, t0, payment_group,
    coalesce(points, 0)::DECIMAL(38, 2) AS points,
    coalesce(COLUMNS('^tx_.*'), 0) AS '\0',
    coalesce(spend, 0)::DECIMAL(38, 2) AS spend,
    spend_fuel, spend_store, ticket_fuel, ticket_store,
    coalesce(COLUMNS('^emails_.*'), 0) AS '\0',
    mean_gap_days, weekend_share, peak_share,
    coalesce(cross_sell, 0) AS cross_sell,
    if(catalog_views > 0, 1, 0) AS saw_catalog,
    if(promo_views > 0, 1, 0) AS saw_promo,
    if(coupon_views > 0, 1, 0) AS saw_coupon
FROM anchors
LEFT JOIN purchase_features USING (basis, user_id, t0)
LEFT JOIN engagement_features USING (basis, user_id, t0)
