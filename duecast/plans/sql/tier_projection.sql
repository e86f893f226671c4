-- uses: tier_roll_rates
WITH RECURSIVE chances AS (
    SELECT from_tier, to_tier,
           sum(n_loans) / sum(sum(n_loans)) OVER (PARTITION BY from_tier) AS chance
    FROM tier_roll_rates
    GROUP BY from_tier, to_tier),
steps AS (
    SELECT governorate, 0 AS months_ahead, coalesce(overdue_tiers, 'unknown') AS tier,
           CAST(count(*) AS DOUBLE) AS expected_loans
    FROM snapshots
    WHERE snapshot_month = (SELECT max(snapshot_month) FROM snapshots)
    GROUP BY ALL
    UNION ALL
    SELECT governorate, months_ahead + 1, coalesce(to_tier, tier),
           sum(expected_loans * coalesce(chance, 1))
    FROM steps LEFT JOIN chances ON from_tier = tier
    WHERE months_ahead < 12
    GROUP BY ALL)
SELECT * FROM steps WHERE months_ahead > 0 AND expected_loans > 0
