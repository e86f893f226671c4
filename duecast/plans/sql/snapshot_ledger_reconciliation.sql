-- uses: snapshots, installments
SELECT loanid, snapshot_month, installments_overdue, days_overdue,
       count(*) FILTER (is_overdue) AS ledger_installments_overdue,
       coalesce(max(closing_day - due_day) FILTER (is_overdue), 0) AS ledger_days_overdue
FROM (
    SELECT *, CAST(snapshot_month + INTERVAL 1 MONTH AS DATE) AS closing_day,
           due_day < closing_day AND (paid_day IS NULL OR paid_day >= closing_day) AS is_overdue
    FROM snapshots JOIN installments USING (loanid))
GROUP BY ALL
HAVING installments_overdue IS DISTINCT FROM ledger_installments_overdue
    OR days_overdue IS DISTINCT FROM ledger_days_overdue
