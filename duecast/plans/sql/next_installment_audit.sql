-- uses: next_installment_features, due_status
SELECT label_month, loanid,
       CASE WHEN n_due IS NULL THEN 'no_next_installment' ELSE 'rescheduled_and_postponed' END
           AS reason,
       coalesce(d.n_due, 0) AS n_due
FROM next_installment_features LEFT JOIN due_status d USING (label_month, loanid)
WHERE d.n_due IS NULL OR (is_rescheduled_inst = 1 AND is_postponed_inst = 1)
