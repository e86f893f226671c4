-- uses: feature_correlations, tiers
SELECT segment, feature_no, feature, partner,
       partner IS NOT NULL AND feature NOT IN (SELECT 'overdue_tiers_' || tier FROM tiers)
           AS is_dropped
FROM (SELECT unnest((SELECT list(DISTINCT segment) FROM segmented_rows)) AS segment, *
      FROM model_input_columns)
LEFT JOIN (
    SELECT segment, feature_no_b AS feature_no, arg_min(feature_a, feature_no_a) AS partner
    FROM feature_correlations
    WHERE abs_corr > 0.95
    GROUP BY ALL) USING (segment, feature_no)
