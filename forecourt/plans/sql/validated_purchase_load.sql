-- needs: user_keys
SELECT
    coalesce(strftime(tx_date, '%Y-%m'), 'none') AS tx_month,
    CASE
        WHEN (
            merchant IN ('FUEL', 'SHOP_A', 'SHOP_B') AND channel IN ('APP', 'TILL', 'POS') AND account_type = 'PERSON'
        ) IS NOT TRUE THEN 'out_of_scope'
        WHEN user_key IS NULL THEN 'no_user_key'
        WHEN user_id IS NULL THEN 'bad_user_key'
        WHEN tx_date IS NULL THEN 'no_date'
        ELSE 'loaded'
    END AS status,
    count(*) AS row_count,
    sum(coalesce(amount, 0)) AS amount_total
FROM purchases LEFT JOIN user_keys USING (user_key)
GROUP BY ALL
