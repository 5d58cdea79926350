-- needs: contact_links, device_links, email_log
WITH shared_keys AS (
    SELECT bridge, link_key, count(*) AS link_rows, count(DISTINCT user_id) AS user_count
    FROM (
        SELECT 'contacts' AS bridge, contact_key AS link_key, user_id FROM contact_links
        UNION ALL SELECT 'devices', device_id, user_id FROM device_links
    )
    GROUP BY ALL
    HAVING link_rows >= 2
),
event_counts AS (
    SELECT 'contacts' AS bridge, contact_key AS link_key, count(*) AS logged FROM email_log GROUP BY ALL
    UNION ALL SELECT 'devices', device_id, count(*) FROM app_events GROUP BY ALL
)
SELECT * EXCLUDE (logged), coalesce(logged, 0) AS event_rows, event_rows * (link_rows - 1) AS surplus_rows
FROM shared_keys LEFT JOIN event_counts USING (bridge, link_key)
