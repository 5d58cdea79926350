-- needs: feature_values
SELECT
    population, feature, count(x) AS value_count, count(*) - count(x) AS null_count,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    median(x) AS median_value
FROM feature_values
GROUP BY population, feature
