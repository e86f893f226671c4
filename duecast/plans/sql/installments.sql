-- The installments with their total amount and local days.
SELECT *,
       coalesce(nullif(principal_due, 'NaN'), 0) + coalesce(nullif(interest_due, 'NaN'), 0)
           AS amount,
       CAST(epoch_ms(due_date) + INTERVAL 2 HOUR AS DATE) AS due_day,
       CAST(epoch_ms(paid_date) + INTERVAL 2 HOUR AS DATE) AS paid_day
FROM loan_installments
