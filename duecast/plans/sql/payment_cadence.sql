-- uses: cohort, payments
SELECT label_month, loanid, avg_time_betw_payments, avg_time_betw_payments_3m,
       coalesce(CAST(ceil((start_ms - last_paid) / 2592000000) AS BIGINT), 999)
           AS months_since_last_payment,
       CAST(avg_time_betw_payments IS NULL AS INTEGER) AS avg_time_betw_payments_isna,
       CAST(avg_time_betw_payments_3m IS NULL AS INTEGER) AS avg_time_betw_payments_3m_isna
FROM (
    SELECT label_month, start_ms, c.loanid,
           avg(gap) AS avg_time_betw_payments,
           avg(gap) FILTER (txn_date >= back3_ms) AS avg_time_betw_payments_3m
    FROM cohort c LEFT JOIN payments p ON p.loanid = c.loanid AND txn_date < start_ms
    GROUP BY ALL)
LEFT JOIN (
    SELECT label_month, loanid, max(paid_date) AS last_paid
    FROM label_months JOIN loan_installments ON paid_date < start_ms
    GROUP BY ALL) USING (label_month, loanid)
