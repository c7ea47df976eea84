-- uses: attribute_rows
SELECT posting_key, requisition_key, posting_id, ats, company_token, company_name, segment, title,
       job_family, seniority_band, is_people_leadership, department, team, employment_type,
       location_raw, is_remote, job_url, compensation_summary,
       compensation_summary IS NOT NULL AS has_disclosed_pay, published_at,
       list_min(seen) AS first_seen_date, snapshot_date AS last_seen_date,
       len(seen) AS snapshots_observed, snapshot_date = max(snapshot_date) OVER () AS is_open,
       snapshot_date - timezone('UTC', published_at)::DATE AS days_since_published,
       if(is_open, NULL, snapshot_date - list_min(seen)) AS days_observed_open
FROM attribute_rows
