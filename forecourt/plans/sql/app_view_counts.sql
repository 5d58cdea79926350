-- needs: anchors, engagement_features
SELECT user_id, coalesce(COLUMNS('.*_views$'), 0) AS '\0', if(COLUMNS('(.*)_views$') > 0, 1, 0) AS 'saw_\1'
FROM anchors LEFT JOIN engagement_features USING (basis, user_id, t0)
WHERE basis = 'training'
