-- uses: history
SELECT label_month, loanid,
       CASE WHEN since_overdue != 51 THEN since_overdue ELSE 999 END AS months_since_last_overdue,
       CASE WHEN since_overdue != 51 THEN 0 ELSE 1 END AS never_overdue,
       CASE WHEN always_zero THEN 50 ELSE since_peak - 1 END AS months_since_last_max_days
FROM (
    SELECT label_month, loanid,
           min(months_back) FILTER (installments_overdue IS DISTINCT FROM 0) AS since_overdue,
           bool_and(days_overdue IS NOT DISTINCT FROM 0) AS always_zero,
           first(months_back ORDER BY days_overdue DESC, snapshot_month)
               FILTER (days_overdue IS NOT NULL) AS since_peak
    FROM history
    GROUP BY ALL)
