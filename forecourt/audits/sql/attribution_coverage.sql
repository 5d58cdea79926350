-- needs: user_keys, contact_links, device_links
WITH facts AS (
    SELECT 'purchases' AS source_table, 'user' AS key_space, user_key AS row_key FROM purchases
    UNION ALL SELECT 'app_activity', 'user', user_key FROM app_activity
    UNION ALL SELECT 'points_ledger', 'user', user_key FROM points_ledger
    UNION ALL SELECT 'email_sends', 'contact', lower(contact_key) FROM email_sends
    UNION ALL SELECT 'email_opens', 'contact', lower(contact_key) FROM email_opens
    UNION ALL SELECT 'app_events', 'device', device_id FROM app_events
),
reach AS (
    SELECT key_space, row_key, count(DISTINCT users.user_id) AS known_users
    FROM (
        SELECT 'user' AS key_space, user_key AS row_key, user_id FROM user_keys WHERE user_id IS NOT NULL
        UNION ALL SELECT 'contact', contact_key, user_id FROM contact_links
        UNION ALL SELECT 'device', device_id, user_id FROM device_links
    )
    LEFT JOIN users USING (user_id)
    GROUP BY key_space, row_key
)
SELECT
    source_table,
    CASE
        WHEN row_key IS NULL THEN 'no_key'
        WHEN known_users IS NULL THEN 'unresolved'
        ELSE ['unknown_user', 'one_user', 'several_users'][least(known_users, 2) + 1]
    END AS status,
    count(*) AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY source_table) AS row_share
FROM facts LEFT JOIN reach USING (key_space, row_key)
GROUP BY source_table, status
