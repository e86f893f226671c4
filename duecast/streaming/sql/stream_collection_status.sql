-- uses: installments, payments
SELECT loanid, officer_id, amount_due, coalesce(n, 0) AS n_payments,
       coalesce(total, 0) AS amount_paid, first_payment_ms,
       CASE WHEN n IS NULL THEN 'unpaid'
            WHEN total >= amount_due - 0.005 THEN 'covered'
            ELSE 'short' END AS status
FROM (
    SELECT loanid, sum(amount) AS amount_due
    FROM installments
    WHERE due_day BETWEEN DATE '2021-04-01' AND DATE '2021-04-30'
    GROUP BY ALL)
LEFT JOIN loans USING (loanid)
LEFT JOIN (
    SELECT loanid, count(*) AS n, sum(transactionamount) AS total, min(txn_date) AS first_payment_ms
    FROM payments
    WHERE local_month = DATE '2021-04-01' AND transactionamount IS NOT NULL
    GROUP BY ALL) USING (loanid)
