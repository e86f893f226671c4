-- uses: cohort
SELECT label_month, c.loanid,
       max(CASE WHEN is_rescheduled = 1 AND changed_date < start_ms THEN 1 ELSE 0 END)
           AS is_rescheduled_inst,
       max(CASE WHEN is_postponed = 1 AND changed_date < start_ms THEN 1 ELSE 0 END)
           AS is_postponed_inst,
       coalesce(min(due_date - start_ms) // 86400000, -1) AS days_till_next_inst,
       CAST(count(due_date) = 0 AS INTEGER) AS days_till_next_inst_na
FROM cohort c
LEFT JOIN loan_installments i ON i.loanid = c.loanid AND due_date >= start_ms AND due_date < end_ms
GROUP BY ALL
