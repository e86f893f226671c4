-- uses: default_labels
SELECT label_month,
       CASE WHEN paid_in_time THEN 0
            WHEN is_paid IS NOT NULL THEN 1 - is_paid
            WHEN last_principal_overdue IS DISTINCT FROM 0 THEN 1 END AS month_end_status,
       pay_status AS final_status,
       count(*) AS n_loans
FROM default_labels
JOIN loan_profile USING (label_month, loanid)
LEFT JOIN due_status USING (label_month, loanid)
LEFT JOIN (
    SELECT DISTINCT label_month, loanid, true AS paid_in_time
    FROM label_months JOIN payments ON local_month = label_month
    WHERE transactionamount IS NOT NULL AND posted_date < end_ms) USING (label_month, loanid)
GROUP BY ALL
