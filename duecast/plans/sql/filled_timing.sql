-- uses: training_population, scoring_population, payment_timing_stats
-- The payment timing of both populations, each filled from its own rows.
SELECT purpose, label_month, loanid, is_mature,
       ppinsts_month, previous_defaults, previous_paid_intime, earlyinst_month,
       avg_early_days_month, filled_3m AS avg_early_days_3m_month,
       coalesce(t.last_early_days_month, filled_3m - 30) AS last_early_days_month,
       coalesce(t.std_early_days_month, -1) AS std_early_days_month,
       coalesce(t.std_early_days_3m_month, -1) AS std_early_days_3m_month,
       CAST(t.avg_early_days_month IS NULL AS INTEGER) AS avg_early_days_isna_month,
       CAST(t.avg_early_days_3m_month IS NULL AS INTEGER) AS avg_early_days_3m_isna_month,
       CAST(t.last_early_days_month IS NULL AS INTEGER) AS last_early_days_isna_month,
       CAST(t.std_early_days_3m_month IS NULL AS INTEGER) AS std_early_days_3m_isna_month,
       CAST(t.std_early_days_month IS NULL AS INTEGER) AS std_early_days_isna_month
FROM (
    SELECT *,
           coalesce(avg_early_days_3m_month, 2 * min(avg_early_days_3m_month) OVER (
               PARTITION BY purpose, label_month, is_mature)) AS filled_3m
    FROM (SELECT 'training' AS purpose, label_month, loanid, is_mature FROM training_population
          UNION ALL
          SELECT 'scoring', label_month, loanid, is_mature FROM scoring_population)
    JOIN payment_timing_stats USING (label_month, loanid)) AS t
WHERE t.avg_early_days_month IS NOT NULL AND filled_3m IS NOT NULL
