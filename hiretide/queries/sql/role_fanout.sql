-- uses: unified_postings
SELECT snapshot_date, company_token, requisition_key, min(trim(lower(title))) AS role_title,
       count(*) AS postings_in_requisition, count(DISTINCT location_raw) AS locations,
       bool_or(is_remote) AS any_remote
FROM unified_postings WHERE requisition_key IS NOT NULL GROUP BY ALL
