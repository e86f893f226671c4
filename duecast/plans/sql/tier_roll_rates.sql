-- uses: snapshots
SELECT *, n_loans / sum(n_loans) OVER (PARTITION BY snapshot_month, from_tier) AS roll_rate
FROM (
    SELECT s.snapshot_month,
           coalesce(s.overdue_tiers, 'unknown') AS from_tier,
           CASE WHEN later.loanid IS NULL THEN 'gone'
                ELSE coalesce(later.overdue_tiers, 'unknown') END AS to_tier,
           count(*) AS n_loans,
           coalesce(sum(s.wallet), 0) AS total_wallet
    FROM snapshots s
    LEFT JOIN snapshots later
           ON later.loanid = s.loanid AND later.snapshot_month = s.snapshot_month + INTERVAL 1 MONTH
    WHERE s.snapshot_month < (SELECT max(snapshot_month) FROM snapshots)
    GROUP BY ALL)
