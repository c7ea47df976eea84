-- uses: raw_postings
SELECT count(*) AS row_count, count(DISTINCT company_token) AS companies,
       count(DISTINCT snapshot_date) AS snapshots,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM raw_postings
