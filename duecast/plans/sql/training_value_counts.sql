-- uses: training_set
SELECT column_name, value_text, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text)
            AS INTEGER) AS frequency_rank
FROM (
    UNPIVOT (SELECT CAST(COLUMNS(['pay_status', 'is_mature', 'overdue_tiers',
                                  'months_since_last_max_days']) AS VARCHAR)
             FROM training_set)
    ON COLUMNS(*) INTO NAME column_name VALUE value_text)
GROUP BY column_name, value_text
