-- The numeric model inputs in their fixed order.
SELECT CAST(generate_subscripts(features, 1) AS INTEGER) AS feature_no, unnest(features) AS feature
FROM (SELECT [
    'principal', 'loan_tenure', 'loan_tenure_days', 'age_at_issue', 'last_principal_overdue',
    'last_interest_overdue', 'max_days_overdue', 'months_since_last_max_days', 'last_wallet',
    'wallet_ratio', 'last_provision', 'max_provision', 'is_new', 'months_since_last_overdue',
    'never_overdue', 'is_mature', 'rescheduledinsts', 'postponedinsts', 'rescheduledtimes',
    'last_rescheduled_date', 'last_postponed_date', 'ppinsts_month', 'previous_defaults',
    'previous_paid_intime', 'earlyinst_month', 'avg_early_days_month', 'avg_early_days_3m_month',
    'last_early_days_month', 'std_early_days_month', 'std_early_days_3m_month',
    'avg_early_days_isna_month', 'avg_early_days_3m_isna_month', 'last_early_days_isna_month',
    'std_early_days_3m_isna_month', 'std_early_days_isna_month', 'is_rescheduled_inst',
    'is_postponed_inst', 'days_till_next_inst', 'days_till_next_inst_na', 'paid_month_3',
    'paid_month_2', 'paid_month_1', 'paid_insts_3', 'paid_insts_2', 'paid_insts_1',
    'is_paid_month_3', 'is_paid_month_2', 'is_paid_month_1', 'paid_month_last3',
    'is_paid_month_last3', 'avg_time_betw_payments', 'avg_time_betw_payments_3m',
    'months_since_last_payment', 'avg_time_betw_payments_isna', 'avg_time_betw_payments_3m_isna'
] AS features)
