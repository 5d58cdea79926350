-- needs: user_views
SELECT user_id, topic, count(*) AS view_count, min(event_date) AS first_seen_on, max(event_date) AS last_seen_on
FROM user_views
JOIN (VALUES ('catalog', 'cata'), ('coupon', 'coup'), ('promo', 'promo')) AS topics (topic, marker)
    ON contains(event_name, marker)
WHERE event_date IS NOT NULL
GROUP BY user_id, topic
