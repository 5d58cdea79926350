-- needs: engagement_features
SELECT user_id, emails_sent, emails_opened
FROM engagement_features
WHERE basis = 'training' AND emails_sent + emails_opened > 0
