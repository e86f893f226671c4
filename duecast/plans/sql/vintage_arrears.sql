-- uses: snapshots
SELECT issue_month,
       CAST(date_diff('month', issue_month, snapshot_month) AS INTEGER) AS months_on_book,
       count(*) AS n_loans,
       count(*) FILTER (days_overdue > 30) / count(*) AS share_late,
       coalesce(sum(wallet) FILTER (days_overdue > 30), 0) / nullif(sum(wallet), 0)
           AS wallet_at_risk
FROM (
    SELECT *,
           CAST(date_trunc('month', epoch_ms(issuedate) + INTERVAL 2 HOUR) AS DATE) AS issue_month
    FROM snapshots
    WHERE issuedate IS NOT NULL AND days_overdue IS NOT NULL)
GROUP BY ALL
