-- needs: consumer_purchases, points_movements, user_emails, user_views, training_cohort
WITH facts AS (
    SELECT 'purchases' AS source_table, user_id, tx_date AS fact_date, loaded_at FROM consumer_purchases
    UNION ALL SELECT 'points_ledger', user_id, entry_date, loaded_at FROM points_movements
    UNION ALL SELECT if(kind = 'sent', 'email_sends', 'email_opens'), user_id, event_on, loaded_at FROM user_emails
    UNION ALL SELECT 'app_events', user_id, event_date, loaded_at FROM user_views
)
SELECT
    source_table, label,
    count(*) FILTER (fact_date < t0) AS rows_before,
    count(*) FILTER (fact_date = t0) AS rows_on_t0,
    count(*) FILTER (fact_date > t0) AS rows_after,
    count(t0) - count(fact_date) AS rows_undated,
    count(*) FILTER (fact_date < t0 AND loaded_at::DATE > t0) AS loaded_too_late
FROM (
    SELECT source_table, unnest([0, 1]) AS label
    FROM unnest(['purchases', 'points_ledger', 'email_sends', 'email_opens', 'app_events']) AS names (source_table)
)
LEFT JOIN (FROM facts JOIN training_cohort USING (user_id)) USING (source_table, label)
GROUP BY source_table, label
