-- uses: loan_profile, due_status, label_month_payments
SELECT label_month, loanid,
       CASE label_source WHEN 'payment' THEN 0 WHEN 'schedule' THEN 1 - is_paid ELSE 1 END
           AS pay_status,
       label_source
FROM (
    SELECT label_month, loanid, is_paid,
           CASE WHEN transactionamount IS NOT NULL THEN 'payment'
                WHEN is_paid IS NOT NULL THEN 'schedule'
                WHEN last_principal_overdue IS DISTINCT FROM 0 THEN 'arrears' END AS label_source
    FROM loan_profile
    LEFT JOIN due_status USING (label_month, loanid)
    LEFT JOIN label_month_payments USING (label_month, loanid))
WHERE label_source IS NOT NULL
