-- uses: feature_rows
SELECT * EXCLUDE (purpose) FROM feature_rows WHERE purpose = 'scoring'
