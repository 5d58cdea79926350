-- needs: email_events, contact_links
SELECT user_id, kind, contact_key, event_on FROM email_events JOIN contact_links USING (contact_key)
