-- uses: training_set
-- The training rows with their segment and its adjustments.
SELECT * EXCLUDE (is_static) REPLACE (
    CASE WHEN is_static AND last_early_days_isna_month = 1 THEN avg_early_days_3m_month
         WHEN segment = 'variable_noprovisions' AND last_early_days_isna_month = 1 THEN -1
         ELSE last_early_days_month END AS last_early_days_month,
    CASE WHEN is_static AND avg_time_betw_payments_3m_isna = 1 THEN avg_time_betw_payments
         ELSE avg_time_betw_payments_3m END AS avg_time_betw_payments_3m,
    CASE WHEN is_static AND std_early_days_isna_month = 1 THEN std_early_days_3m_month
         ELSE std_early_days_month END AS std_early_days_month,
    CASE WHEN is_static THEN 1 ELSE is_paid_month_3 END AS is_paid_month_3,
    CASE WHEN is_static THEN 1 ELSE is_paid_month_2 END AS is_paid_month_2,
    CASE WHEN is_static THEN 1 ELSE is_paid_month_1 END AS is_paid_month_1)
FROM (
    SELECT *,
           CASE WHEN overdue_tiers IS NULL OR overdue_tiers NOT IN ('(-1, 0]', '(0, 7]')
                    THEN 'provisions'
                WHEN never_overdue = 1 THEN 'static_noprovisions'
                ELSE 'variable_noprovisions' END AS segment,
           segment = 'static_noprovisions' AS is_static
    FROM training_set)
