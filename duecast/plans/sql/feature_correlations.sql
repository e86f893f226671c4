-- uses: segmented_rows, model_input_columns, category_values
WITH cells AS (
    SELECT label_month, loanid, feature_no, value
    FROM (UNPIVOT (SELECT label_month, loanid, CAST(COLUMNS(* EXCLUDE (
                       label_month, loanid, segment, governorate, beneficiarytype_s, businesssector,
                       gender, overdue_tiers)) AS DOUBLE)
                   FROM segmented_rows)
          ON COLUMNS(* EXCLUDE (label_month, loanid)) INTO NAME feature VALUE value)
    JOIN numeric_inputs USING (feature)
    UNION ALL
    SELECT label_month, loanid, feature_no,
           CAST(v.category IS NOT DISTINCT FROM i.category AS DOUBLE)
    FROM category_values v JOIN indicator_inputs i USING (source_column)),
pairs AS (
    SELECT segment, a.feature_no AS feature_no_a, b.feature_no AS feature_no_b,
           abs(corr(a.value, b.value)) AS strength
    FROM segmented_rows
    JOIN cells a USING (label_month, loanid)
    JOIN cells b USING (label_month, loanid)
    WHERE a.feature_no < b.feature_no
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value))
SELECT segment, feature_no_a, feature_no_b, feature_a, feature_b,
       CASE WHEN strength < 1e-8 THEN 0 ELSE strength END AS abs_corr
FROM (
    SELECT unnest((SELECT list(DISTINCT segment) FROM segmented_rows)) AS segment,
           a.feature_no AS feature_no_a, b.feature_no AS feature_no_b,
           a.feature AS feature_a, b.feature AS feature_b
    FROM model_input_columns a JOIN model_input_columns b ON a.feature_no < b.feature_no)
LEFT JOIN pairs USING (segment, feature_no_a, feature_no_b)
