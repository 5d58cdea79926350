-- Purchase features for every anchor that has any purchases.
-- needs: anchors, consumer_purchases, payment_labels
WITH history AS (
    SELECT *, (amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM anchors JOIN consumer_purchases USING (user_id)
    WHERE tx_date BETWEEN purchases_from AND t0 - 1 AND (loaded_at >= loaded_by) IS NOT TRUE
),
overall AS (
    SELECT
        basis, user_id, t0,
        count(DISTINCT tx_id) AS tx_count,
        count(DISTINCT tx_id) FILTER (tx_date > t0 - to_months(1)) AS tx_1m,
        count(DISTINCT tx_id) FILTER (tx_date > t0 - to_months(3)) AS tx_3m,
        count(DISTINCT tx_id) FILTER (tx_date > t0 - to_months(6)) AS tx_6m,
        nullif(count(tx_id), 0) AS identified,
        count(*) FILTER (dayname(tx_date) IN ('Saturday', 'Sunday')) AS on_weekend,
        count(*) FILTER (hour(tx_at) IN (7, 8, 9, 18, 19, 20)) AS at_peak
    FROM history
    GROUP BY ALL
),
categories AS (
    SELECT
        basis, user_id, t0,
        count(*) AS category_count,
        sum(totals.spend) AS spend,
        any_value(totals) FILTER (category = 'fuel') AS fuel,
        any_value(totals) FILTER (category = 'store') AS store
    FROM (
        SELECT basis, user_id, t0, category, {
            'ids': count(DISTINCT tx_id),
            'spend': sum(amount),
            'ticket': sign(sum(cents)) * ((abs(sum(cents)) + 50 * count(cents)) // (100 * nullif(count(cents), 0)))
        } AS totals
        FROM history
        GROUP BY basis, user_id, t0, category
    )
    GROUP BY basis, user_id, t0
),
favourites AS (
    SELECT DISTINCT ON (basis, user_id, t0) *
    FROM (SELECT basis, user_id, t0, payment_method, count(DISTINCT tx_id) AS method_tx_count FROM history GROUP BY ALL)
    ORDER BY method_tx_count DESC, payment_method NULLS LAST
),
cadence AS (
    SELECT basis, user_id, t0, sum(gaps)::BIGINT AS gap_count, sum(span) AS gap_days
    FROM (
        SELECT basis, user_id, t0, user_key, count(DISTINCT tx_date) - 1 AS gaps, max(tx_date) - min(tx_date) AS span
        FROM history
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    basis, user_id, t0,
    payment_method, method_tx_count, coalesce(label_group, payment_method) AS payment_group,
    tx_count, coalesce(fuel.ids, 0) AS tx_fuel, coalesce(store.ids, 0) AS tx_store, tx_1m, tx_3m, tx_6m,
    category_count, (category_count - 1)::INTEGER AS cross_sell,
    spend, fuel.spend AS spend_fuel, store.spend AS spend_store,
    fuel.ticket::DOUBLE AS ticket_fuel, store.ticket::DOUBLE AS ticket_store,
    gap_count, ((200 * gap_days + gap_count) // (2 * nullif(gap_count, 0)))::DOUBLE / 100 AS mean_gap_days,
    ((2000 * on_weekend + identified) // (2 * identified))::DOUBLE / 1000 AS weekend_share,
    ((2000 * at_peak + identified) // (2 * identified))::DOUBLE / 1000 AS peak_share
FROM overall
JOIN categories USING (basis, user_id, t0)
JOIN favourites USING (basis, user_id, t0)
JOIN cadence USING (basis, user_id, t0)
LEFT JOIN payment_labels USING (payment_method)
