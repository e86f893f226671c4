-- uses: cohort
-- Per label month, the usable earlier snapshots of its cohort.
SELECT c.label_month, c.start_ms, s.*,
       date_diff('month', s.snapshot_month, c.label_month) AS months_back
FROM cohort c
JOIN snapshots s ON s.loanid = c.loanid AND s.snapshot_month < c.label_month
WHERE s.snapshot_month NOT BETWEEN DATE '2019-09-01' AND DATE '2019-12-01'
