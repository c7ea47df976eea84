-- The store's payloads after the daily job.
-- uses: committed_jobs
SELECT * FROM store_payloads
UNION ALL
SELECT posting_key, payload_hash, min(snapshot_date), payload
FROM committed_jobs ANTI JOIN store_payloads USING (posting_key, payload_hash) GROUP BY ALL
