-- uses: default_labels
SELECT label_month, dimension, category,
       count(*) AS n_loans,
       count(*) FILTER (pay_status = 1) AS n_defaults,
       n_defaults / n_loans AS default_rate,
       coalesce(sum(wallet) FILTER (pay_status = 1), 0) AS defaulted_wallet
FROM (
    SELECT label_month, pay_status, wallet,
           unnest(['all', 'governorate', 'businesssector', 'gender', 'beneficiarytype_s'])
               AS dimension,
           unnest([NULL, governorate, businesssector, gender, beneficiarytype_s]) AS category
    FROM default_labels JOIN cohort USING (label_month, loanid))
GROUP BY label_month, dimension, category
