-- uses: feature_rows
-- The training rows of all four label months.
SELECT f.* EXCLUDE (purpose), product_id, pay_status
FROM feature_rows f JOIN training_population USING (label_month, loanid)
WHERE purpose = 'training'
