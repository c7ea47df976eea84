-- uses: unified_postings
SELECT *,
       avg(open_roles) OVER (
           PARTITION BY company_token ORDER BY snapshot_date RANGE INTERVAL 27 DAYS PRECEDING
       ) AS average_28d,
       open_roles / nullif(average_28d, 0) AS momentum,
       rank() OVER (PARTITION BY snapshot_date ORDER BY open_roles DESC) AS market_rank
FROM (
    SELECT company_token, snapshot_date, count(DISTINCT requisition_key) AS open_roles
    FROM unified_postings GROUP BY ALL
)
