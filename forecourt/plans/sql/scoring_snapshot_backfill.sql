-- needs: model_rows
SELECT t0 AS as_of, * EXCLUDE (basis, t0, label) FROM model_rows WHERE basis = 'scoring' AND t0 = last_day(t0)
