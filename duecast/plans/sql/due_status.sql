-- uses: label_months
SELECT label_month, loanid,
       count(*) AS n_due,
       count(*) FILTER (is_rescheduled = 1 OR paid_date < end_ms) AS n_met,
       CAST(n_due = n_met AS INTEGER) AS is_paid
FROM label_months
JOIN loan_installments ON due_date >= start_ms AND due_date < end_ms
GROUP BY label_month, loanid
