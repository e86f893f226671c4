-- uses: snapshots, transactions
SELECT 'snapshot_repeat' AS rule_name, count(*) - (SELECT count(*) FROM snapshots) AS n_rows
FROM loan_snapshots
UNION ALL
SELECT 'transaction_repeat', count(*) - count(DISTINCT txn_no) FROM loan_transactions
UNION ALL
SELECT 'snapshot_orphan', count(*) FROM snapshots ANTI JOIN loans USING (loanid)
UNION ALL
SELECT 'installment_orphan', count(*) FROM loan_installments ANTI JOIN loans USING (loanid)
UNION ALL
SELECT 'transaction_orphan', count(*) FROM transactions ANTI JOIN loans USING (loanid)
UNION ALL
SELECT 'unknown_product', count(*) FROM loans ANTI JOIN loan_products USING (product_id)
UNION ALL
SELECT 'bad_principal', count(*) FROM snapshots WHERE principal IS NULL OR principal <= 0
UNION ALL
SELECT 'bad_days_overdue', count(*) FROM snapshots WHERE days_overdue < 0 OR days_overdue > 10000
UNION ALL
SELECT 'undated_change', count(*) FROM loan_installments
WHERE 1 IN (is_rescheduled, is_postponed) AND changed_date IS NULL
UNION ALL
SELECT 'payment_without_amount', count(*) FROM transactions
WHERE txn_type = 'pay_installment' AND transactionamount IS NULL
