-- uses: filled_timing, overdue_recency, reschedule_features, next_installment_features
-- uses: payment_history_features, payment_cadence
-- Every feature of the complete rows of both populations.
SELECT * REPLACE (
    coalesce(f.avg_time_betw_payments, avg(f.avg_time_betw_payments) OVER same_month)
        AS avg_time_betw_payments,
    coalesce(f.avg_time_betw_payments_3m, avg(f.avg_time_betw_payments) OVER same_month)
        AS avg_time_betw_payments_3m)
FROM (
    SELECT *
    FROM (SELECT *
          FROM loan_profile
          JOIN tenure_and_age USING (label_month, loanid)
          JOIN overdue_recency USING (label_month, loanid)
          WHERE COLUMNS(*) IS NOT NULL)
    JOIN filled_timing USING (label_month, loanid)
    JOIN reschedule_features USING (label_month, loanid)
    JOIN next_installment_features USING (label_month, loanid)
    JOIN (SELECT label_month, loanid, overdue_tiers FROM cohort) USING (label_month, loanid)
    JOIN payment_history_features USING (label_month, loanid)
    JOIN payment_cadence USING (label_month, loanid)) AS f
WINDOW same_month AS (PARTITION BY purpose, label_month)
