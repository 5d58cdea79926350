-- The user id that each spelling of a user key stands for; null for a malformed key.
SELECT user_key, try_cast(regexp_extract(user_key[10:39], '^[0-9]+$') AS BIGINT) AS user_id
FROM (
    SELECT user_key FROM purchases
    UNION SELECT user_key FROM app_activity
    UNION SELECT user_key FROM points_ledger
)
