-- needs: user_milestones
SELECT user_id, registered_on, nullif(t0, cutoff) AS activated_on, t0, (t0 < cutoff)::INTEGER AS label
FROM (SELECT *, DATE '2025-06-01' AS cutoff, least(activated_on, cutoff) AS t0 FROM user_milestones)
WHERE registered_on BETWEEN DATE '2024-01-01' AND DATE '2025-03-01'
