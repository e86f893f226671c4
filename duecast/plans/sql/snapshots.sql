-- The snapshots, each once, with NaN as null.
SELECT DISTINCT * REPLACE (
    nullif(principal, 'NaN') AS principal,
    nullif(principal_overdue, 'NaN') AS principal_overdue,
    nullif(interest_overdue, 'NaN') AS interest_overdue,
    nullif(principal_paid, 'NaN') AS principal_paid,
    nullif(wallet, 'NaN') AS wallet,
    nullif(provision, 'NaN') AS provision)
FROM loan_snapshots
