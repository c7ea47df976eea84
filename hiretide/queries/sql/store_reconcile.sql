SELECT posting_key, payload_hash,
       CASE WHEN posting_key IS NULL THEN 'no_id' WHEN kept IS NULL THEN 'missing'
            WHEN kept > 1 THEN 'repeated' WHEN named IS NULL THEN 'unused' END AS problem,
       coalesce(named, 0) AS snapshot_rows, coalesce(kept, 0) AS payload_rows,
       snapshot_rows * (payload_rows - 1) AS row_error
FROM (SELECT posting_key, payload_hash, count(*) AS named FROM store_snapshots GROUP BY ALL)
FULL JOIN (
    SELECT posting_key, payload_hash, count(*) AS kept
    FROM store_payloads WHERE posting_key IS NOT NULL GROUP BY ALL
) USING (posting_key, payload_hash)
WHERE problem IS NOT NULL
