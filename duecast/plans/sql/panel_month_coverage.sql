-- uses: snapshots
SELECT snapshot_month, n_rows, n_loans,
       n_loans - n_stayed AS n_entered,
       (SELECT count(*) FROM snapshots s WHERE s.snapshot_month = month_before) - n_stayed
           AS n_left,
       snapshot_month = (SELECT max(snapshot_month) FROM snapshots) AS is_latest
FROM (
    SELECT s.snapshot_month, s.snapshot_month - INTERVAL 1 MONTH AS month_before,
           count(*) AS n_rows, count(DISTINCT s.loanid) AS n_loans,
           count(DISTINCT earlier.loanid) AS n_stayed
    FROM loan_snapshots s
    LEFT JOIN snapshots earlier
           ON earlier.loanid = s.loanid
          AND earlier.snapshot_month = s.snapshot_month - INTERVAL 1 MONTH
    GROUP BY ALL)
