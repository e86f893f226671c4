-- uses: label_months, payments
SELECT label_month, loanid, count(*) AS n_payments, sum(transactionamount) AS transactionamount
FROM label_months
JOIN payments ON txn_date >= start_ms AND txn_date < end_ms
GROUP BY ALL
