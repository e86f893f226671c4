-- uses: snapshots, tiers
SELECT snapshot_month, overdue_tiers AS stored_tier, tier AS derived_tier, count(*) AS n_loans,
       overdue_tiers IS NOT DISTINCT FROM tier AS agrees
FROM snapshots LEFT JOIN tiers ON days_overdue > low AND days_overdue <= high
GROUP BY ALL
