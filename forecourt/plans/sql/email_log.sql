-- Sends and opens of any date, by lower-cased contact key.
SELECT kind, lower(contact_key) AS contact_key, event_at, event_at::DATE AS event_on, loaded_at
FROM (
    SELECT *, 'sent' AS kind, 'Sent' AS own_type FROM email_sends
    UNION ALL SELECT *, 'open', 'Open' FROM email_opens
)
WHERE event_type = own_type AND contact_key IS NOT NULL
