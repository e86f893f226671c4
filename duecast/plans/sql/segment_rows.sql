-- uses: segmented_rows
SELECT label_month, loanid, segment, pay_status, last_early_days_month, std_early_days_month,
       avg_time_betw_payments_3m, is_paid_month_3, is_paid_month_2, is_paid_month_1,
       is_paid_month_last3
FROM segmented_rows
