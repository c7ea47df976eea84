-- Each posting's newest staged row, with all the dates on which it was seen.
-- uses: staged_rows
SELECT DISTINCT ON (posting_key) *
FROM staged_rows
JOIN (SELECT posting_key, list(DISTINCT snapshot_date) AS seen FROM staged_rows GROUP BY ALL)
    USING (posting_key)
ORDER BY posting_key, snapshot_date DESC, fetched_at DESC, payload_hash DESC
