-- uses: payments
WITH dues AS (
    SELECT loanid, inst_no, due_date, paid_date,
           greatest(if(isfinite(principal_due), principal_due, 0)::VARCHAR::DECIMAL(25, 2)
                    + if(isfinite(interest_due), interest_due, 0)::VARCHAR::DECIMAL(25, 2), 0) AS due
    FROM loan_installments
), owed AS (
    SELECT *, sum(due) OVER (PARTITION BY loanid ORDER BY due_date, inst_no) AS owed FROM dues
), running AS (
    SELECT loanid, txn_date, txn_no,
           sum(if(isfinite(transactionamount), transactionamount, 0)::VARCHAR::DECIMAL(25, 2))
               OVER (PARTITION BY loanid ORDER BY txn_date, txn_no) AS total
    FROM payments
), lasting AS (
    SELECT *, min(total) OVER backwards AS stays_above, first(total) OVER backwards AS final_total
    FROM running
    WINDOW backwards AS (PARTITION BY loanid ORDER BY txn_date DESC, txn_no DESC)
)
SELECT loanid, inst_no, due::DOUBLE AS amount_due,
       least(greatest(coalesce(max(final_total), 0) - (owed - due), 0), due)::DOUBLE AS amount_covered,
       min(txn_date) FILTER (stays_above >= owed) AS covered_ms, paid_date,
       floor((covered_ms + 7200000) / 86400000)
           IS NOT DISTINCT FROM floor((paid_date + 7200000) / 86400000) AS agrees
FROM owed LEFT JOIN lasting USING (loanid)
GROUP BY loanid, inst_no, due, owed, paid_date
