-- needs: app_view_counts
SELECT user_id, saw_catalog, saw_promo, saw_coupon FROM app_view_counts
