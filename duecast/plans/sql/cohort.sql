-- uses: label_months, snapshots
-- Per label month, the snapshots of the month before.
SELECT * FROM label_months JOIN snapshots ON snapshot_month = month_before
