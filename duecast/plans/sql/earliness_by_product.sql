-- uses: installments
-- The days by which each paid installment of a product was early.
SELECT product_id, list(due_day - paid_day) AS days
FROM installments LEFT JOIN loans USING (loanid)
WHERE paid_day IS NOT NULL
GROUP BY product_id
