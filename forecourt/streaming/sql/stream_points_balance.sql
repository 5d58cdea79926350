-- needs: points_movements
SELECT
    user_id, sum(greatest(amount, 0)) AS earned, sum(greatest(-amount, 0)) AS redeemed, earned - redeemed AS points,
    max(entry_date) AS last_entry_date
FROM points_movements
WHERE entry_date IS NOT NULL
GROUP BY user_id
