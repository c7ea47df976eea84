-- uses: persisted_snapshots, new_payload_versions
SELECT store_date, count(*) FILTER (kind = 'snapshot') AS snapshot_rows,
       count(DISTINCT posting_key) AS postings,
       count(*) FILTER (kind != 'snapshot') AS payload_rows,
       count(*) FILTER (kind = 'added') AS payloads_added,
       store_date IN (SELECT snapshot_date FROM parsed_files WHERE valid) AS replaced
FROM (
    SELECT snapshot_date AS store_date, 'snapshot' AS kind, posting_key FROM persisted_snapshots
    UNION ALL SELECT first_seen_date, 'stored', NULL FROM store_payloads
    UNION ALL SELECT first_seen_date, 'added', NULL FROM new_payload_versions
)
GROUP BY store_date
