-- Usable links from devices to users, repeats included.
SELECT device_id, user_id FROM devices WHERE device_id IS NOT NULL AND user_id IS NOT NULL
