-- needs: email_log
SELECT kind, contact_key, event_on FROM email_log WHERE event_on < DATE '2025-06-01'
