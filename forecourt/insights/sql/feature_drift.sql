-- needs: binned_feature_values, training_set, scoring_set, feature_names
WITH shares AS (
    SELECT
        feature, bin,
        count(*) FILTER (NOT scored) / (SELECT nullif(count(*), 0) FROM training_set) AS trained_share,
        count(*) FILTER (scored) / (SELECT nullif(count(*), 0) FROM scoring_set) AS scored_share
    FROM (
        SELECT feature, bin::VARCHAR AS bin, population = 'score' AS scored FROM binned_feature_values
        UNION ALL SELECT 'payment_group', payment_group, false FROM training_set
        UNION ALL SELECT 'payment_group', payment_group, true FROM scoring_set
    )
    GROUP BY feature, bin
),
floored AS (
    SELECT
        feature, true AS occupied,
        if(trained_share < 0.0001, 0.0001, trained_share) AS t, if(scored_share < 0.0001, 0.0001, scored_share) AS s
    FROM shares
)
SELECT feature, count(occupied)::INTEGER AS bin_count, sum((s - t) * ln(s / t)) AS psi
FROM feature_names LEFT JOIN floored USING (feature)
GROUP BY feature
