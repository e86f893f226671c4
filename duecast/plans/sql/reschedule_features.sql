-- uses: cohort
SELECT label_month, c.loanid,
       count(*) FILTER (is_rescheduled = 1) AS rescheduledinsts,
       count(*) FILTER (is_postponed = 1) AS postponedinsts,
       count(DISTINCT changed_date) FILTER (is_rescheduled = 1) AS rescheduledtimes,
       (start_ms - coalesce(max(changed_date) FILTER (is_rescheduled = 1),
                            epoch_ms(DATE '2018-01-01' - INTERVAL 2 HOUR))) // 86400000
           AS last_rescheduled_date,
       (start_ms - coalesce(max(changed_date) FILTER (is_postponed = 1),
                            epoch_ms(DATE '2018-01-01' - INTERVAL 2 HOUR))) // 86400000
           AS last_postponed_date
FROM cohort c
LEFT JOIN loan_installments i ON i.loanid = c.loanid AND changed_date < start_ms
GROUP BY label_month, c.loanid, start_ms
