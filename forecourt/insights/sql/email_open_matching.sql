-- needs: email_log
WITH sent AS (
    SELECT DISTINCT contact_key, event_at AS sent_at FROM email_log WHERE kind = 'sent' AND event_at IS NOT NULL
),
opened AS (
    SELECT sent.contact_key, sent_at, min(epoch_us(event_at) - epoch_us(sent_at)) / 3600e6 AS hours_to_open
    FROM (FROM email_log WHERE kind = 'open') AS opens
    ASOF JOIN sent ON opens.contact_key = sent.contact_key AND event_at >= sent_at
    WHERE event_at <= sent_at + INTERVAL 168 HOUR
    GROUP BY ALL
)
SELECT
    sent_at::DATE AS send_date, count(*) AS sends, count(hours_to_open) AS opened_sends,
    opened_sends / sends AS open_rate, avg(hours_to_open) AS mean_hours_to_open
FROM sent LEFT JOIN opened USING (contact_key, sent_at)
GROUP BY send_date
