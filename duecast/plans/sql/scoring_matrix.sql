-- uses: scoring_features, indicator_arrays, unseen_categories
SELECT * EXCLUDE (purpose, governorate, beneficiarytype_s, businesssector, gender, overdue_tiers)
FROM scoring_features JOIN indicator_arrays USING (label_month, loanid)
WHERE purpose = 'scoring' AND loanid NOT IN (SELECT loanid FROM unseen_categories)
