SELECT loanid, product_id, loan_status
FROM loans JOIN loan_products USING (product_id)
WHERE is_seasonal = false
