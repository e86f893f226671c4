-- The transactions, each once, with NaN as null and their local day.
SELECT DISTINCT txn_no, loanid, txn_type, txn_date, posted_date,
       nullif(transactionamount, 'NaN') AS transactionamount,
       CAST(epoch_ms(txn_date) + INTERVAL 2 HOUR AS DATE) AS txn_day
FROM loan_transactions
