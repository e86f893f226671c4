-- uses: category_values, indicator_inputs
-- The indicators of every feature row.
SELECT purpose, label_month, loanid,
       list(CAST(v.category IS NOT DISTINCT FROM i.category AS INTEGER) ORDER BY feature_no)
           AS indicators
FROM category_values v JOIN indicator_inputs i USING (source_column)
GROUP BY ALL
