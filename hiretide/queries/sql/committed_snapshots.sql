-- The store's snapshots after the daily job.
-- uses: committed_jobs
SELECT * FROM store_snapshots
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM tested_days WHERE outcome = 'committed')
UNION ALL SELECT * EXCLUDE (payload) FROM committed_jobs
