-- uses: unified_postings
SELECT company_token, company_name, segment, min(ats) AS ats, count(*) AS open_postings,
       count(DISTINCT requisition_key) AS open_requisitions,
       count(DISTINCT job_family) AS job_families, count(*) FILTER (is_remote) AS remote_postings,
       floor(1000 * remote_postings / open_postings + 0.5) / 10 AS pct_remote,
       floor(1000 * count(compensation_summary) / open_postings + 0.5) / 10
           AS pct_with_pay_disclosed,
       floor(100 * open_postings / nullif(open_requisitions, 0) + 0.5) / 100
           AS postings_per_requisition,
       min(published_at) AS oldest_posting_at, max(published_at) AS newest_posting_at,
       snapshot_date AS as_of_date
FROM unified_postings
GROUP BY company_token, company_name, segment, snapshot_date
QUALIFY snapshot_date = max(snapshot_date) OVER ()
