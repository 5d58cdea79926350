-- Usable links from lower-cased contact keys to users, repeats included.
SELECT lower(contact_key) AS contact_key, try_cast(regexp_extract(user_ref, '^[0-9]+$') AS BIGINT) AS user_id
FROM contacts
WHERE contact_key IS NOT NULL AND user_id IS NOT NULL
