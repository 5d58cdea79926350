-- needs: user_milestones
SELECT user_id, registered_on, DATE '2025-09-30' AS t0
FROM user_milestones
WHERE registered_on BETWEEN DATE '2025-05-30' AND t0 AND (activated_on <= t0) IS NOT TRUE
