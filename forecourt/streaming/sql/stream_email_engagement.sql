-- needs: user_emails
SELECT
    user_id, date_trunc('week', event_on)::DATE AS week_start,
    count(*) FILTER (kind = 'sent') AS emails_sent, count(*) FILTER (kind = 'open') AS emails_opened
FROM user_emails
WHERE event_on IS NOT NULL
GROUP BY user_id, week_start
