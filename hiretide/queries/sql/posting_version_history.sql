-- uses: snapshot_calendar
WITH daily AS (
    SELECT posting_key, snapshot_date, n,
           first(payload_hash ORDER BY fetched_at DESC, payload_hash DESC) AS payload_hash
    FROM store_snapshots JOIN snapshot_calendar USING (snapshot_date)
    WHERE posting_key IS NOT NULL GROUP BY ALL
)
SELECT posting_key,
       (row_number() OVER (PARTITION BY posting_key ORDER BY min(n)))::INT AS period_number,
       payload_hash, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       count(*) AS snapshots, max(n) = (SELECT max(n) FROM snapshot_calendar) AS is_current
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY posting_key, payload_hash ORDER BY n) AS run
    FROM daily
)
GROUP BY posting_key, payload_hash, run
