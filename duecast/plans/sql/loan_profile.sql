-- uses: history
SELECT label_month, loanid,
       any_value(principal ORDER BY snapshot_month) AS principal,
       any_value(principal_overdue ORDER BY snapshot_month DESC) AS last_principal_overdue,
       any_value(interest_overdue ORDER BY snapshot_month DESC) AS last_interest_overdue,
       max(days_overdue) AS max_days_overdue,
       any_value(beneficiarytype_s ORDER BY snapshot_month) AS beneficiarytype_s,
       any_value(wallet ORDER BY snapshot_month DESC) AS last_wallet,
       max(wallet / nullif(history.principal, 0)) FILTER (months_back = 1) AS wallet_ratio,
       any_value(businesssector ORDER BY snapshot_month) AS businesssector,
       any_value(provision ORDER BY snapshot_month DESC) AS last_provision,
       max(provision) AS max_provision,
       any_value(gender ORDER BY snapshot_month) AS gender,
       any_value(governorate ORDER BY snapshot_month) AS governorate
FROM history
GROUP BY label_month, loanid
