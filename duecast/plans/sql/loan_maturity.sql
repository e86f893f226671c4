-- uses: cohort
SELECT label_month, loanid,
       CAST(NOT EXISTS (SELECT 1 FROM loan_installments i
                        WHERE i.loanid = c.loanid AND i.due_date >= c.start_ms) AS INTEGER)
           AS is_mature
FROM cohort c
