-- uses: tenure_and_age, eligible_loans, default_labels, open_loans, loan_maturity
SELECT label_month, loanid, loan_tenure, product_id, is_mature, pay_status
FROM tenure_and_age
JOIN eligible_loans USING (loanid)
JOIN default_labels USING (label_month, loanid)
JOIN open_loans USING (label_month, loanid)
JOIN loan_maturity USING (label_month, loanid)
WHERE loan_tenure > 2
