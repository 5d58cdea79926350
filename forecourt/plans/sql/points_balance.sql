-- needs: engagement_features
SELECT user_id, points FROM engagement_features WHERE basis = 'training' AND movements > 0
