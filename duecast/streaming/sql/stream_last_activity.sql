-- uses: transactions
SELECT loanid, txn_no AS last_txn_no, txn_date AS last_txn_date, txn_type AS last_txn_type,
       transactionamount AS last_txn_amount
FROM transactions
QUALIFY row_number() OVER (PARTITION BY loanid ORDER BY txn_date DESC, txn_no DESC) = 1
