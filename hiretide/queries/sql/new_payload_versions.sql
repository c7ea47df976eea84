-- uses: landed_jobs
SELECT posting_key, payload_hash, min(snapshot_date) AS first_seen_date, payload
FROM landed_jobs ANTI JOIN store_payloads USING (posting_key, payload_hash)
WHERE posting_key IS NOT NULL
GROUP BY ALL
