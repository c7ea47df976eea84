-- uses: raw_postings
SELECT snapshot_date, snapshot_rows, coalesce(added, 0) AS new_payloads,
       coalesce(added_bytes, 0)::BIGINT AS stored_bytes, coalesce(live, 0)::BIGINT AS live_bytes,
       (sum(coalesce(added_bytes, 0)) OVER (ORDER BY snapshot_date))::BIGINT AS total_stored_bytes
FROM (SELECT snapshot_date, count(*) AS snapshot_rows FROM store_snapshots GROUP BY ALL)
LEFT JOIN (
    SELECT first_seen_date AS snapshot_date, count(*) AS added, sum(strlen(payload)) AS added_bytes
    FROM store_payloads GROUP BY ALL
) USING (snapshot_date)
LEFT JOIN (SELECT snapshot_date, sum(strlen(payload)) AS live FROM raw_postings GROUP BY ALL)
    USING (snapshot_date)
