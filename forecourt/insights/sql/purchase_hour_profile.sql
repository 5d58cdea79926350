-- needs: history_before_anchor, training_cohort
SELECT
    label, category, isodow(tx_date)::INTEGER AS iso_weekday, coalesce(hour(tx_at), 0)::INTEGER AS hour_of_day,
    count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    row_count / sum(row_count) OVER (PARTITION BY label, category) AS row_share
FROM history_before_anchor JOIN training_cohort USING (user_id)
GROUP BY label, category, iso_weekday, hour_of_day
