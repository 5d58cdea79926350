-- App events of any date that show an offer.
SELECT * FROM app_events WHERE regexp_matches(event_name, 'view.(promo|coupon|cata)', 's')
