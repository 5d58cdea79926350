-- needs: binned_feature_values, training_set
SELECT
    feature, bin, min(x) AS min_value, max(x) AS max_value, count(*) AS user_count, sum(label)::BIGINT AS positives,
    avg(label) AS activation_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM training_set) AS lift
FROM binned_feature_values
WHERE population != 'score'
GROUP BY feature, bin
