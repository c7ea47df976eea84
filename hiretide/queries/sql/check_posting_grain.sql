-- uses: fct_posting_snapshot
SELECT posting_key, snapshot_date, count(*) AS rows_at_grain
FROM fct_posting_snapshot GROUP BY ALL HAVING rows_at_grain > 1
