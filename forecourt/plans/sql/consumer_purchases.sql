-- In-scope purchases of any date, with or without a user id.
-- needs: user_keys
SELECT *, if(merchant = 'FUEL', 'fuel', 'store') AS category
FROM purchases LEFT JOIN user_keys USING (user_key)
WHERE merchant IN ('FUEL', 'SHOP_A', 'SHOP_B') AND channel IN ('APP', 'TILL', 'POS') AND account_type = 'PERSON'
