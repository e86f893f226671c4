-- uses: label_months, payments
SELECT label_month, window_name, from_ms AS start_ms, to_ms AS end_ms,
       (SELECT count(*) FROM loan_installments WHERE due_date >= from_ms AND due_date < to_ms)
           AS n_due,
       (SELECT count(*) FROM payments WHERE txn_date >= from_ms AND txn_date < to_ms) AS n_payments,
       (SELECT coalesce(sum(transactionamount), 0) FROM payments
        WHERE txn_date >= from_ms AND txn_date < to_ms) AS amount_paid
FROM (
    SELECT label_month,
           unnest(['label', 'last_month', 'history', 'timing']) AS window_name,
           unnest([start_ms, back1_ms, back3_ms, back4_ms]) AS from_ms,
           unnest([end_ms, start_ms, start_ms, start_ms]) AS to_ms
    FROM label_months)
