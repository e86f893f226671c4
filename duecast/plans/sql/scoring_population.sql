-- uses: tenure_and_age, eligible_loans, open_loans, loan_maturity, loan_profile, due_status
SELECT label_month, loanid, loan_tenure, is_mature,
       CASE WHEN n_due IS NOT NULL THEN 'due' ELSE 'arrears' END AS reason
FROM tenure_and_age
JOIN eligible_loans USING (loanid)
JOIN open_loans USING (label_month, loanid)
JOIN loan_maturity USING (label_month, loanid)
JOIN loan_profile USING (label_month, loanid)
LEFT JOIN due_status USING (label_month, loanid)
WHERE label_month = DATE '2021-04-01' AND loan_tenure > 1
  AND (n_due IS NOT NULL OR last_principal_overdue IS DISTINCT FROM 0)
