-- uses: training_set
WITH reached AS (
    SELECT label_month,
           CASE WHEN loan_tenure IS NULL OR loan_tenure <= 2 THEN 1
                WHEN e.loanid IS NULL THEN 2
                WHEN d.loanid IS NULL THEN 3
                WHEN o.loanid IS NULL THEN 4
                WHEN p.loanid IS NULL THEN 5
                WHEN t.loanid IS NULL THEN 6
                ELSE 7 END AS last_stage
    FROM tenure_and_age
    LEFT JOIN eligible_loans e USING (loanid)
    LEFT JOIN default_labels d USING (label_month, loanid)
    LEFT JOIN open_loans o USING (label_month, loanid)
    LEFT JOIN payment_timing_stats p USING (label_month, loanid)
    LEFT JOIN (SELECT label_month, loanid FROM training_set) t USING (label_month, loanid)),
stages AS (
    SELECT label_month, unnest([1, 2, 3, 4, 5, 6, 7]) AS stage_no,
           unnest(['cohort', 'tenure', 'product', 'labelled', 'open', 'timed', 'complete']) AS stage
    FROM label_months
    WHERE label_month < DATE '2021-04-01')
SELECT *,
       coalesce(lag(n_loans) OVER (PARTITION BY label_month ORDER BY stage_no) - n_loans, 0)
           AS n_lost
FROM (
    SELECT label_month, stage_no, stage, count(*) FILTER (last_stage >= stage_no) AS n_loans
    FROM stages LEFT JOIN reached USING (label_month)
    GROUP BY ALL)
