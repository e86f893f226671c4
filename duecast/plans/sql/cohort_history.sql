-- uses: history
SELECT label_month, loanid, snapshot_month, CAST(months_back AS INTEGER) AS months_back,
       principal_overdue, interest_overdue, installments_overdue, days_overdue, principal_paid,
       wallet, provision
FROM history
