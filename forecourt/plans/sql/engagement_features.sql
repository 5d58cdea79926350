-- Points, email and view totals for every anchor that has any such facts.
-- needs: anchors, points_movements, user_emails, user_views
SELECT
    basis, user_id, t0,
    count(*) FILTER (kind = 'points') AS movements,
    sum(amount) AS points,
    count(*) FILTER (kind = 'sent') AS emails_sent,
    count(*) FILTER (kind = 'open') AS emails_opened,
    count(*) FILTER (contains(event_name, 'cata')) AS catalog_views,
    count(*) FILTER (contains(event_name, 'coup')) AS coupon_views,
    count(*) FILTER (contains(event_name, 'promo')) AS promo_views
FROM anchors
JOIN (
    SELECT user_id, entry_date AS fact_date, loaded_at, 'points' AS kind, amount FROM points_movements
    UNION ALL BY NAME SELECT user_id, event_on AS fact_date, loaded_at, kind FROM user_emails
    UNION ALL BY NAME SELECT user_id, event_date AS fact_date, loaded_at, event_name FROM user_views
) USING (user_id)
WHERE fact_date < t0 AND (loaded_at >= loaded_by) IS NOT TRUE
GROUP BY ALL
