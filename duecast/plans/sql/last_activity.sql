-- uses: cohort, transactions
SELECT label_month, c.loanid,
       (start_ms - coalesce(txn_date, epoch_ms(DATE '2018-01-01' - INTERVAL 2 HOUR))) // 86400000
           AS last_activity_date,
       txn_no AS last_txn_no, txn_type AS last_txn_type, transactionamount AS last_txn_amount
FROM cohort c
JOIN loans l ON l.loanid = c.loanid
LEFT JOIN transactions t ON t.loanid = c.loanid AND txn_date < start_ms
QUALIFY row_number() OVER (
    PARTITION BY label_month, c.loanid ORDER BY txn_date DESC, txn_no DESC) = 1
