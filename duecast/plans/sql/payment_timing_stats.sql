-- uses: label_months, installments
SELECT label_month, loanid,
       count(early) AS ppinsts_month,
       count(*) FILTER (early IS NULL OR early < 0) AS previous_defaults,
       count(*) FILTER (early >= 0) AS previous_paid_intime,
       count(*) FILTER (early > 0) AS earlyinst_month,
       avg(early) AS avg_early_days_month,
       avg(early) FILTER (due_date >= back4_ms) AS avg_early_days_3m_month,
       last(early ORDER BY due_date, inst_no) FILTER (due_date >= back1_ms)
           AS last_early_days_month,
       stddev_samp(early) AS std_early_days_month,
       stddev_samp(early) FILTER (due_date >= back4_ms) AS std_early_days_3m_month
FROM (
    SELECT *, CAST(CASE WHEN paid_date < start_ms THEN due_day - paid_day END AS DOUBLE) AS early
    FROM label_months JOIN installments ON due_date < start_ms)
GROUP BY ALL
