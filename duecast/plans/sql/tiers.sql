-- The overdue tiers: more than low, at most high days overdue.
SELECT *, '(' || low || ', ' || high || ']' AS tier
FROM (VALUES (-1, 0), (0, 7), (7, 30), (30, 60), (60, 90), (90, 120), (120, 10000))
     AS bands (low, high)
