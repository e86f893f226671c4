-- uses: cohort, payments
SELECT *,
       CAST(paid_month_3 > 0 AS INTEGER) AS is_paid_month_3,
       CAST(paid_month_2 > 0 AS INTEGER) AS is_paid_month_2,
       CAST(paid_month_1 > 0 AS INTEGER) AS is_paid_month_1,
       paid_month_3 + paid_month_2 + paid_month_1 AS paid_month_last3,
       is_paid_month_3 + is_paid_month_2 + is_paid_month_1 AS is_paid_month_last3
FROM (
    SELECT label_month, loanid,
           coalesce(round(sum(transactionamount) FILTER (months_back = 3), 8), 0) AS paid_month_3,
           coalesce(round(sum(transactionamount) FILTER (months_back = 2), 8), 0) AS paid_month_2,
           coalesce(round(sum(transactionamount) FILTER (months_back = 1), 8), 0) AS paid_month_1,
           count(*) FILTER (months_back = 3) AS paid_insts_3,
           count(*) FILTER (months_back = 2) AS paid_insts_2,
           count(*) FILTER (months_back = 1) AS paid_insts_1
    FROM (SELECT *, date_diff('month', local_month, label_month) AS months_back
          FROM cohort LEFT JOIN payments USING (loanid))
    GROUP BY ALL)
