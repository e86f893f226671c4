-- uses: label_months, snapshots
SELECT *
FROM (
    SELECT label_month, loanid,
           stddev_samp(principal_overdue) AS principal_overdue_std,
           stddev_samp(interest_overdue) AS interest_overdue_std,
           stddev_samp(days_overdue) AS days_overdue_std,
           stddev_samp(installments_overdue) AS installments_overdue_std,
           stddev_samp(principal_paid) AS principal_paid_std,
           stddev_samp(wallet) AS wallet_std,
           stddev_samp(provision) AS provision_std
    FROM label_months
    JOIN snapshots ON date_diff('month', snapshot_month, label_month) BETWEEN 1 AND 3
    GROUP BY ALL)
WHERE coalesce(principal_overdue_std, interest_overdue_std, days_overdue_std,
               installments_overdue_std, principal_paid_std, wallet_std, provision_std) IS NOT NULL
