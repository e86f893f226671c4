WITH cells AS (
    SELECT 'loan_snapshots' AS table_name, *
    FROM (SELECT [CAST(COLUMNS(*) AS VARCHAR), typeof(COLUMNS(*))] FROM loan_snapshots)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'loans', *
    FROM (SELECT [CAST(COLUMNS(*) AS VARCHAR), typeof(COLUMNS(*))] FROM loans)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'loan_products', *
    FROM (SELECT [CAST(COLUMNS(*) AS VARCHAR), typeof(COLUMNS(*))] FROM loan_products)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'loan_installments', *
    FROM (SELECT [CAST(COLUMNS(*) AS VARCHAR), typeof(COLUMNS(*))] FROM loan_installments)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'loan_transactions', *
    FROM (SELECT [CAST(COLUMNS(*) AS VARCHAR), typeof(COLUMNS(*))] FROM loan_transactions)
    UNPIVOT (cell FOR column_name IN (*)))
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       CAST(sum(n_null) OVER (PARTITION BY table_name) AS BIGINT) AS table_nulls
FROM (
    SELECT *, CASE cell WHEN ['nan', 'DOUBLE'] THEN NULL
                        WHEN ['-0.0', 'DOUBLE'] THEN '0.0'
                        ELSE cell[1] END AS value
    FROM cells)
GROUP BY table_name, column_name
