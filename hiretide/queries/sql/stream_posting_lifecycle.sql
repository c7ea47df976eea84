SELECT posting_key, min(snapshot_date) AS first_seen_date, max(snapshot_date) AS last_seen_date,
       count(DISTINCT snapshot_date) AS snapshots_observed,
       count(DISTINCT payload_hash) AS versions,
       last(payload_hash ORDER BY snapshot_date, fetched_at, payload_hash) AS latest_hash,
       last_seen_date = (SELECT max(snapshot_date) FROM store_snapshots) AS is_open
FROM store_snapshots WHERE posting_key IS NOT NULL GROUP BY posting_key
