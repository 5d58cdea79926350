-- needs: contact_links, device_links, user_milestones
WITH RECURSIVE links AS (
    SELECT 'contact ' || contact_key AS link_key, user_id FROM contact_links JOIN users USING (user_id)
    UNION SELECT 'device ' || device_id, user_id FROM device_links JOIN users USING (user_id)
),
neighbours AS (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS neighbour FROM links AS a JOIN links AS b USING (link_key)
),
reachable (user_id, reached) AS (
    SELECT user_id, user_id FROM users
    UNION SELECT user_id, neighbour FROM reachable JOIN neighbours USING (reached)
)
SELECT
    user_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    min(activated_on) OVER (PARTITION BY cluster_id) AS cluster_activated_on
FROM (SELECT user_id, min(reached) AS cluster_id FROM reachable GROUP BY user_id) JOIN user_milestones USING (user_id)
