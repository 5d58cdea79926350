-- Sends and opens, once per contact link.
-- needs: email_log, contact_links
SELECT * FROM email_log JOIN contact_links USING (contact_key)
