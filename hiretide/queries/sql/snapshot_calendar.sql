-- The dates that have a snapshot, numbered.
SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
FROM store_snapshots GROUP BY snapshot_date
