-- uses: unified_postings
SELECT posting_key, requisition_key, snapshot_date, company_token, job_family, seniority_band,
       is_people_leadership, is_remote, compensation_summary IS NOT NULL AS has_disclosed_pay,
       1 AS posting_count,
       1 / count(*) OVER (PARTITION BY snapshot_date, requisition_key) AS requisition_weight
FROM unified_postings WHERE requisition_key IS NOT NULL
