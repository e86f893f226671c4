-- uses: transactions
SELECT txn_day AS local_date, txn_type, epoch_ms(txn_day - INTERVAL 2 HOUR) AS day_start_ms,
       count(*) AS n_txns, count(DISTINCT loanid) AS n_loans,
       coalesce(sum(transactionamount), 0) AS total_amount
FROM transactions
GROUP BY ALL
