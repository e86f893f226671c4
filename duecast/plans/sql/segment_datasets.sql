-- uses: correlated_feature_pruning
SELECT *
FROM (
    SELECT segment, count(*) AS n_rows, count(DISTINCT loanid) AS n_loans,
           count(*) FILTER (pay_status = 1) AS n_defaults
    FROM segmented_rows
    GROUP BY ALL)
JOIN (
    SELECT segment,
           list(feature ORDER BY feature_no) FILTER (NOT is_dropped) AS kept_features,
           coalesce(list(feature ORDER BY feature_no) FILTER (is_dropped), []) AS dropped_features
    FROM correlated_feature_pruning
    GROUP BY ALL) USING (segment)
