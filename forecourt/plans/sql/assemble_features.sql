-- needs: feature_rows
SELECT * EXCLUDE (basis) FROM feature_rows WHERE basis = 'training'
