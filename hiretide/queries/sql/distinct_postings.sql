-- The exact counts that the daily sketches estimate.
SELECT period, coalesce(segment, 'none') AS segment, count(*) AS snapshot_rows,
       count(DISTINCT posting_key) AS postings,
       count(DISTINCT (posting_key, payload_hash)) AS versions
FROM (
    SELECT *, unnest([date_trunc('week', snapshot_date)::DATE::VARCHAR, 'all']) AS period
    FROM store_snapshots WHERE posting_key IS NOT NULL
)
GROUP BY 1, 2
