-- The label months, with the bounds of their windows at local midnight.
SELECT label_month,
       CAST(label_month - INTERVAL 1 MONTH AS DATE) AS month_before,
       epoch_ms(label_month + INTERVAL 1 MONTH - INTERVAL 2 HOUR) AS end_ms,
       epoch_ms(label_month - INTERVAL 2 HOUR) AS start_ms,
       epoch_ms(label_month - INTERVAL 1 MONTH - INTERVAL 2 HOUR) AS back1_ms,
       epoch_ms(label_month - INTERVAL 3 MONTH - INTERVAL 2 HOUR) AS back3_ms,
       epoch_ms(label_month - INTERVAL 4 MONTH - INTERVAL 2 HOUR) AS back4_ms
FROM (VALUES (DATE '2021-01-01'), (DATE '2021-02-01'), (DATE '2021-03-01'), (DATE '2021-04-01'))
     AS months (label_month)
