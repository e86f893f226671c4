-- uses: numeric_inputs, indicator_inputs
SELECT feature_no, feature, 'numeric' AS kind, feature AS source_column FROM numeric_inputs
UNION ALL
SELECT feature_no, feature, 'indicator', source_column FROM indicator_inputs
