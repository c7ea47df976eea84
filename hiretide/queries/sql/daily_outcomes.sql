-- What the daily job does with each fetched date.
-- uses: committed_payloads
SELECT *, (SELECT count(*) FROM committed_payloads WHERE first_seen_date = snapshot_date)
        - (SELECT count(*) FROM store_payloads WHERE first_seen_date = snapshot_date)
            AS payloads_added
FROM tested_days
