-- uses: snapshots
-- The seven arrears and balance measures, one row each.
SELECT loanid, snapshot_month, measure, value
FROM snapshots
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    principal_overdue, interest_overdue, days_overdue, installments_overdue, principal_paid, wallet,
    provision))
