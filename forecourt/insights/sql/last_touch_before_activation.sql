-- needs: first_activation, user_emails, user_views
WITH touches AS (
    SELECT user_id, activated_on - touched_on AS days_ago, touch
    FROM (
        SELECT user_id, event_on AS touched_on, 'email_' || kind AS touch FROM user_emails
        UNION ALL SELECT user_id, event_date, 'app_view' FROM user_views
    )
    JOIN first_activation USING (user_id)
    WHERE days_ago BETWEEN 1 AND 30
)
SELECT
    user_id, activated_on,
    coalesce(first(touch ORDER BY days_ago, list_position(['app_view', 'email_open', 'email_sent'], touch)), 'none')
        AS last_touch,
    min(days_ago)::INTEGER AS days_before,
    count(DISTINCT days_ago) AS touch_days
FROM first_activation LEFT JOIN touches USING (user_id)
GROUP BY user_id, activated_on
