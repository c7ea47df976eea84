-- uses: fct_posting_snapshot
SELECT date_trunc('week', snapshot_date)::DATE AS week_start,
       coalesce(f.job_family, 'all') AS job_family,
       coalesce(f.seniority_band, 'all') AS seniority_band,
       count(*) AS posting_days, sum(requisition_weight) AS role_days,
       count(DISTINCT posting_key) AS postings, count(DISTINCT requisition_key) AS roles,
       count(DISTINCT company_token) AS companies,
       avg(is_remote::INT) AS remote_share, avg(has_disclosed_pay::INT) AS pay_share
FROM fct_posting_snapshot f GROUP BY week_start, CUBE (f.job_family, f.seniority_band)
