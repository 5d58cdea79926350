-- Offer views, once per device link.
-- needs: offer_views, device_links
SELECT * FROM offer_views JOIN device_links USING (device_id)
