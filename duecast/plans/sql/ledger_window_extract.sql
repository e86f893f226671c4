-- uses: installments, transactions
SELECT source_table, CAST(date_trunc('month', local_day) AS DATE) AS local_month,
       count(*) AS n_rows, count(DISTINCT loanid) AS n_loans,
       min(instant) AS first_ms, max(instant) AS last_ms, sum(amount) AS total_amount
FROM (
    SELECT 'loan_installments' AS source_table, loanid, due_day AS local_day, due_date AS instant,
           amount
    FROM installments
    UNION ALL
    SELECT 'loan_transactions', loanid, txn_day, txn_date, coalesce(transactionamount, 0)
    FROM transactions)
WHERE local_day >= DATE '2020-09-01' AND local_day < DATE '2021-04-01'
GROUP BY ALL
