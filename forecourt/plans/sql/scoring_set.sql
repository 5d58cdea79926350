-- needs: model_rows
SELECT * EXCLUDE (basis, t0) FROM model_rows WHERE basis = 'scoring' AND t0 = DATE '2025-09-30'
