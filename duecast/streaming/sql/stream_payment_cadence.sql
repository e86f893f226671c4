-- uses: payments
SELECT loanid, count(*) AS n_payments, max(txn_date) AS last_payment_ms,
       avg(gap) AS avg_time_betw_payments, last(gap ORDER BY txn_date, txn_no) AS last_gap_days
FROM payments
GROUP BY loanid
