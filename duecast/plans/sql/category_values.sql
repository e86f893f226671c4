-- uses: feature_rows
-- The four text values of every feature row, one row each.
SELECT purpose, label_month, loanid, source_column, category
FROM feature_rows
UNPIVOT INCLUDE NULLS (
    category FOR source_column IN (beneficiarytype_s, businesssector, gender, overdue_tiers))
