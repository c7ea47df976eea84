-- uses: fct_posting_skill
SELECT posting_key, skill, snapshot_date, count(*) AS rows_at_grain
FROM fct_posting_skill GROUP BY ALL HAVING rows_at_grain > 1
