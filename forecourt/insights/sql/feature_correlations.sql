-- needs: feature_values, training_set, feature_names
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM (
        SELECT user_id, feature, x FROM feature_values WHERE population != 'score' AND x IS NOT NULL
        UNION ALL SELECT user_id, 'label', label FROM training_set
    )
),
names AS (SELECT if(feature = 'payment_group', 'label', feature) AS feature FROM feature_names),
measured AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b, count(*) AS pairs,
        count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 AS varies,
        corr(a.x, b.x) AS of_values, corr(a.place, b.place) AS of_ranks
    FROM ranked AS a JOIN ranked AS b ON a.user_id = b.user_id AND a.feature < b.feature
    GROUP BY a.feature, b.feature
)
SELECT
    feature_a, feature_b, coalesce(pairs, 0) AS pair_count,
    if(varies, of_values, NULL) AS pearson, if(varies, of_ranks, NULL) AS rank_correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names AS a JOIN names AS b ON a.feature < b.feature)
LEFT JOIN measured USING (feature_a, feature_b)
