-- uses: dim_posting
SELECT company_name, title, compensation_summary, count(*) AS postings,
       min(first_seen_date) AS first_seen_date
FROM dim_posting WHERE is_open GROUP BY ALL
