-- uses: training_set, scoring_features, numeric_inputs
WITH cells AS (
    UNPIVOT (
        SELECT is_training, CAST(COLUMNS(* EXCLUDE (
            is_training, label_month, loanid, governorate, beneficiarytype_s, businesssector,
            gender, overdue_tiers)) AS DOUBLE)
        FROM (SELECT true AS is_training, * FROM training_set
              UNION ALL BY NAME
              SELECT false AS is_training, * FROM scoring_features))
    ON COLUMNS(* EXCLUDE (is_training)) INTO NAME feature VALUE value),
shares AS (
    SELECT *,
           count(*) FILTER (is_training) OVER at_or_below
               / nullif(count(*) FILTER (is_training) OVER (PARTITION BY feature), 0)
               AS train_share,
           count(*) FILTER (NOT is_training) OVER at_or_below
               / nullif(count(*) FILTER (NOT is_training) OVER (PARTITION BY feature), 0)
               AS score_share
    FROM cells
    WINDOW at_or_below AS (PARTITION BY feature ORDER BY round(value, 6)))
SELECT feature,
       avg(value) FILTER (is_training) AS train_mean,
       avg(value) FILTER (NOT is_training) AS score_mean,
       max(abs(train_share - score_share)) AS ks_distance
FROM numeric_inputs LEFT JOIN shares USING (feature)
GROUP BY feature
