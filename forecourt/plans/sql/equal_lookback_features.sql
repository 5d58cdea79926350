-- needs: model_rows
SELECT * EXCLUDE (basis) FROM model_rows WHERE basis = 'equal_lookback'
