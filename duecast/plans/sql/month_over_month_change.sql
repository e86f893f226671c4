-- uses: label_months, snapshot_measures
SELECT label_month, loanid,
       coalesce(max(change) FILTER (measure = 'principal_overdue'), 0) AS principal_overdue_change,
       coalesce(max(change) FILTER (measure = 'interest_overdue'), 0) AS interest_overdue_change,
       coalesce(max(change) FILTER (measure = 'days_overdue'), 0) AS days_overdue_change,
       coalesce(max(change) FILTER (measure = 'installments_overdue'), 0)
           AS installments_overdue_change,
       coalesce(max(change) FILTER (measure = 'principal_paid'), 0) AS principal_paid_change,
       coalesce(max(change) FILTER (measure = 'wallet'), 0) AS wallet_change,
       coalesce(max(change) FILTER (measure = 'provision'), 0) AS provision_change
FROM (
    SELECT label_month, later.loanid, later.measure,
           CASE WHEN earlier.value != 0
                    THEN coalesce(later.value, earlier.value) / earlier.value - 1
                WHEN earlier.value = 0 AND later.value != 0 THEN 1 END AS change
    FROM label_months
    JOIN snapshot_measures later ON later.snapshot_month = month_before
    JOIN snapshot_measures earlier
      ON earlier.loanid = later.loanid AND earlier.measure = later.measure
     AND earlier.snapshot_month = label_month - INTERVAL 2 MONTH)
GROUP BY label_month, loanid
HAVING count(change) > 0
