-- uses: payments
SELECT loanid, local_month, count(*) AS paid_insts,
       coalesce(round(sum(transactionamount), 8), 0) AS paid_amount,
       CAST(paid_amount > 0 AS INTEGER) AS is_paid
FROM payments
GROUP BY loanid, local_month
