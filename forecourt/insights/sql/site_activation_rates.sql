-- needs: history_before_anchor, eligible_users, training_cohort
WITH homes AS (
    SELECT user_id, label, first(site ORDER BY visits DESC, site) AS site
    FROM (SELECT user_id, site, count(DISTINCT tx_id) AS visits FROM history_before_anchor GROUP BY ALL)
    JOIN eligible_users USING (user_id)
    JOIN training_cohort USING (user_id)
    WHERE site IS NOT NULL AND visits > 0
    GROUP BY user_id, label
)
SELECT
    site, count(*) AS user_count, sum(label)::BIGINT AS positives, avg(label) AS activation_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM homes) AS lift
FROM homes
GROUP BY site
