-- needs: user_milestones, consumer_purchases
WITH RECURSIVE states AS (SELECT unnest(['idle', 'occasional', 'regular', 'activated']) AS state),
user_months AS (
    SELECT
        user_id, tx_month,
        CASE
            WHEN activated_on <= last_day(tx_month) THEN 'activated'
            WHEN ids >= 2 THEN 'regular'
            WHEN ids = 1 THEN 'occasional'
            ELSE 'idle'
        END AS state
    FROM user_milestones
    JOIN generate_series(DATE '2024-01-01', DATE '2025-09-01', INTERVAL 1 MONTH) AS calendar (tx_month)
        ON registered_on <= last_day(tx_month)
    LEFT JOIN (
        SELECT user_id, date_trunc('month', tx_date) AS tx_month, count(DISTINCT tx_id) AS ids
        FROM consumer_purchases
        GROUP BY ALL
    ) USING (user_id, tx_month)
),
moves AS (
    SELECT state, lead(state) OVER (PARTITION BY user_id ORDER BY tx_month) AS moved_to
    FROM user_months
    QUALIFY moved_to IS NOT NULL
),
chances AS (
    SELECT state, coalesce(moved_to, state) AS next_state, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM states LEFT JOIN moves USING (state)
    GROUP BY state, moved_to
),
forecast (months_ahead, state, expected_users) AS (
    SELECT 0, state, (count(*) FILTER (tx_month = DATE '2025-09-01'))::DOUBLE
    FROM states LEFT JOIN user_months USING (state)
    GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_users * chance)
    FROM forecast JOIN (FROM chances UNION ALL SELECT state, state, 0 FROM states) USING (state)
    WHERE months_ahead < 12
    GROUP BY months_ahead, next_state
)
SELECT * FROM forecast
