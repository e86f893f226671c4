-- uses: due_status, label_month_payments
SELECT label_month,
       1 - is_paid AS schedule_label,
       CAST(transactionamount IS NULL AS INTEGER) AS transaction_label,
       CASE WHEN transactionamount IS NULL THEN 1 - is_paid ELSE 0 END AS pay_status,
       count(*) AS n_loans
FROM due_status FULL JOIN label_month_payments USING (label_month, loanid)
WHERE is_paid IS NOT NULL OR transactionamount IS NOT NULL
GROUP BY ALL
