-- uses: segmented_rows
SELECT segment, actual, predicted,
       count(*) FILTER (pay_status = actual AND guess = predicted) AS n_rows
FROM (
    SELECT segment, pay_status,
           CASE WHEN overdue_tiers IS NULL OR overdue_tiers = '(-1, 0]' THEN 0 ELSE 1 END AS guess,
           unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM segmented_rows)
GROUP BY segment, actual, predicted
