-- uses: history
SELECT label_month,
       CAST(row_number() OVER (PARTITION BY label_month ORDER BY snapshot_month, loanid) AS INTEGER)
           AS row_no,
       loanid, snapshot_month, wallet, days_overdue
FROM history
QUALIFY row_no <= 5
