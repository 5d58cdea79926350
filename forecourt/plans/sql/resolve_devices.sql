-- needs: device_links
SELECT user_id, device_id, event_date, event_name FROM app_events JOIN device_links USING (device_id)
