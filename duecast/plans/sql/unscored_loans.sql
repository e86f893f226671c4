-- uses: scoring_population, scoring_matrix, amounts_to_collect
SELECT label_month, loanid,
       CASE WHEN ppinsts_month IS NULL THEN 'no_timing'
            WHEN ppinsts_month = 0 THEN 'never_cleared'
            WHEN complete.loanid IS NULL THEN 'incomplete_profile'
            WHEN loanid NOT IN (SELECT loanid FROM scoring_features) THEN 'no_timing_fill'
            ELSE 'unseen_category' END AS reason,
       officer_id, coalesce(owed, 0) AS amount_to_collect
FROM scoring_population
JOIN loans USING (loanid)
LEFT JOIN amounts_to_collect USING (loanid)
LEFT JOIN payment_timing_stats USING (label_month, loanid)
LEFT JOIN (SELECT *
           FROM loan_profile
           JOIN tenure_and_age USING (label_month, loanid)
           JOIN overdue_recency USING (label_month, loanid)
           WHERE COLUMNS(*) IS NOT NULL) AS complete USING (label_month, loanid)
WHERE loanid NOT IN (SELECT loanid FROM scoring_matrix)
