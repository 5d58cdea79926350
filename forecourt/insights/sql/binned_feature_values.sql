-- Feature values with their bin among the training set's deciles; -1 for null.
-- needs: feature_values
WITH sorted AS (
    SELECT feature, list(x ORDER BY x) AS known
    FROM feature_values
    WHERE population != 'score' AND x IS NOT NULL
    GROUP BY feature
),
deciles AS (
    SELECT feature, list_distinct([known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)]) AS cuts FROM sorted
)
SELECT * EXCLUDE (cuts), if(x IS NULL, -1, coalesce(len([cut FOR cut IN cuts IF cut < x]), 0))::INTEGER AS bin
FROM feature_values LEFT JOIN deciles USING (feature)
