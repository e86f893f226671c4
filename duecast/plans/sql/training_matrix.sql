-- uses: indicator_arrays
SELECT * EXCLUDE (
    purpose, product_id, governorate, beneficiarytype_s, businesssector, gender, overdue_tiers)
FROM training_set JOIN indicator_arrays USING (label_month, loanid)
