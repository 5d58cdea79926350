-- needs: points_movements
SELECT
    user_id, entry_date,
    sum(coalesce(amount, 0)) AS net_points,
    sum(net_points) OVER in_order AS balance,
    lead(entry_date) OVER in_order AS next_entry_date
FROM points_movements
WHERE entry_date IS NOT NULL
GROUP BY user_id, entry_date
WINDOW in_order AS (PARTITION BY user_id ORDER BY entry_date)
