-- uses: fct_posting_skill
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, skill,
       count(DISTINCT posting_key) AS postings,
       count(DISTINCT (posting_key, snapshot_date)) AS posting_days,
       count(DISTINCT company_token) AS companies
FROM fct_posting_skill GROUP BY ALL
