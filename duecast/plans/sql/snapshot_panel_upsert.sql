SELECT * REPLACE (
    nullif(principal, 'NaN') AS principal,
    nullif(principal_overdue, 'NaN') AS principal_overdue,
    nullif(interest_overdue, 'NaN') AS interest_overdue,
    nullif(principal_paid, 'NaN') AS principal_paid,
    nullif(wallet, 'NaN') AS wallet,
    nullif(provision, 'NaN') AS provision)
FROM (
    SELECT * FROM loan_snapshots
    UNION ALL BY NAME
    SELECT * REPLACE (TRY_CAST(snapshot_month AS DATE) AS snapshot_month)
    FROM snapshot_updates u
    WHERE regexp_full_match(loanid, '[0-9a-f]{24}')
      AND regexp_full_match(u.snapshot_month, '[0-9]{4}-[0-9]{2}-01')
      AND TRY_CAST(u.snapshot_month AS DATE) >= DATE '0001-01-01')
QUALIFY row_number() OVER (
    PARTITION BY loanid, snapshot_month ORDER BY delivery_no DESC NULLS LAST) = 1
