-- uses: filled_timing
SELECT * EXCLUDE (purpose) FROM filled_timing WHERE purpose = 'training'
