-- uses: staged_rows
SELECT * EXCLUDE (fetched_at, payload_hash) FROM staged_rows
