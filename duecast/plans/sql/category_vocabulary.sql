-- uses: training_set
SELECT source_column,
       CAST(row_number() OVER (PARTITION BY source_column ORDER BY category NULLS LAST) AS INTEGER)
           AS category_no,
       category,
       CASE WHEN category_no > 1 OR count(*) OVER (PARTITION BY source_column) != 2
            THEN source_column || '_' || coalesce(category, 'null') END AS indicator,
       n_rows
FROM (
    SELECT source_column, category, count(*) AS n_rows
    FROM training_set
    UNPIVOT INCLUDE NULLS (
        category FOR source_column IN (beneficiarytype_s, businesssector, gender, overdue_tiers))
    GROUP BY ALL)
