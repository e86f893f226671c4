-- uses: training_set
SELECT label_month, overdue_tiers,
       count(*) FILTER (pay_status = 0) AS n_paid,
       count(*) FILTER (pay_status = 1) AS n_defaults,
       n_defaults / (n_paid + n_defaults) AS default_rate
FROM training_set
WHERE overdue_tiers IS NOT NULL
GROUP BY label_month, overdue_tiers
