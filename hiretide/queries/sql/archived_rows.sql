-- Per company, the rows that stay in the store and those that move to the archive.
WITH judged AS (
    SELECT *, company_token NOT IN (SELECT token FROM companies) AS retired FROM store_snapshots
), moved AS (
    SELECT posting_key FROM store_payloads
    WHERE posting_key IN (SELECT posting_key FROM judged GROUP BY ALL HAVING bool_and(retired))
)
SELECT company_token, retired, count(*) FILTER (NOT retired) AS kept_rows,
       count(*) FILTER (retired) AS archived_rows,
       (SELECT count(*) FROM moved
        WHERE posting_key IN (SELECT posting_key FROM judged WHERE company_token = j.company_token)
       ) AS archived_payloads
FROM judged j GROUP BY company_token, retired
