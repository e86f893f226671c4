-- uses: snapshots
SELECT loanid, count(*) AS n_months, max(snapshot_month) AS latest_month,
       any_value(principal ORDER BY snapshot_month) AS principal,
       any_value(wallet ORDER BY snapshot_month DESC) AS last_wallet,
       max(days_overdue) AS max_days_overdue,
       max(snapshot_month) FILTER (installments_overdue IS DISTINCT FROM 0) AS last_overdue_month,
       last(overdue_tiers ORDER BY snapshot_month) AS latest_tier
FROM snapshots
WHERE snapshot_month NOT BETWEEN DATE '2019-09-01' AND DATE '2019-12-01'
GROUP BY loanid
