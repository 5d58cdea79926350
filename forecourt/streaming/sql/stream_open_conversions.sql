-- needs: user_emails, app_transactions
SELECT DISTINCT opens.user_id, event_at AS opened_at, activity_at AS converted_at
FROM (FROM user_emails WHERE kind = 'open') AS opens
ASOF JOIN app_transactions ON opens.user_id = app_transactions.user_id AND event_at < activity_at
WHERE activity_at <= event_at + INTERVAL 168 HOUR
