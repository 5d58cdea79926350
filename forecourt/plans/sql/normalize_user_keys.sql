-- needs: user_keys
SELECT source_table, user_key, user_id, count(*) AS row_count
FROM (
    SELECT 'purchases' AS source_table, user_key FROM purchases
    UNION ALL SELECT 'app_activity', user_key FROM app_activity
    UNION ALL SELECT 'points_ledger', user_key FROM points_ledger
)
JOIN user_keys USING (user_key)
GROUP BY ALL
