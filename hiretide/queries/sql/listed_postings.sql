-- Who lists what on which numbered date. A null key stands for jobs without an id.
-- uses: snapshot_calendar
SELECT DISTINCT company_token, posting_key, n
FROM store_snapshots JOIN snapshot_calendar USING (snapshot_date)
