-- uses: transactions
-- The installment payments, with the days since the loan's payment before.
SELECT *,
       CAST(date_trunc('month', txn_day) AS DATE) AS local_month,
       txn_day - lag(txn_day) OVER (PARTITION BY loanid ORDER BY txn_date, txn_no) AS gap
FROM transactions
WHERE txn_type = 'pay_installment'
