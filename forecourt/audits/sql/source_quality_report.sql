WITH every_row AS (
    SELECT
        'users' AS source_table, user_id::VARCHAR AS row_key, registered_at::DATE AS row_date,
        NULL::TIMESTAMP AS loaded_at, [registered_at::VARCHAR] AS rest
    FROM users
    UNION ALL
    SELECT
        'purchases', user_key, tx_date, loaded_at,
        [tx_id, tx_at::VARCHAR, merchant, channel, account_type, site, payment_method, amount::VARCHAR]
    FROM purchases
    UNION ALL SELECT 'app_activity', user_key, activity_at::DATE, loaded_at, [activity_at::VARCHAR] FROM app_activity
    UNION ALL SELECT 'points_ledger', user_key, entry_date, loaded_at, [amount::VARCHAR] FROM points_ledger
    UNION ALL
    SELECT 'email_sends', contact_key, event_at::DATE, loaded_at, [event_at::VARCHAR, event_type] FROM email_sends
    UNION ALL
    SELECT 'email_opens', contact_key, event_at::DATE, loaded_at, [event_at::VARCHAR, event_type] FROM email_opens
    UNION ALL SELECT 'contacts', contact_key, NULL, NULL, [user_ref] FROM contacts
    UNION ALL SELECT 'devices', user_id::VARCHAR, NULL, NULL, [device_id] FROM devices
    UNION ALL SELECT 'app_events', device_id, event_date, loaded_at, [event_name] FROM app_events
)
SELECT
    source_table,
    count(rest) AS row_count,
    count(rest) - count(row_key) AS null_keys,
    count(DISTINCT row_key) AS distinct_keys,
    count(*) - count(DISTINCT (row_key, row_date, rest)) AS repeated_rows,
    if(source_table IN ('contacts', 'devices'), NULL, count(rest) - count(row_date)) AS undated_rows,
    min(row_date) AS first_date,
    max(row_date) AS last_date,
    if(
        source_table IN ('contacts', 'devices', 'users'), NULL, count(*) FILTER (loaded_at::DATE - row_date > 2)
    ) AS late_rows
FROM unnest([
    'users', 'purchases', 'app_activity', 'points_ledger', 'email_sends', 'email_opens', 'contacts', 'devices',
    'app_events'
]) AS names (source_table)
LEFT JOIN every_row USING (source_table)
GROUP BY source_table
