-- uses: dim_posting, dim_company, fct_posting_snapshot
SELECT count(*) AS postings, count(DISTINCT requisition_key) AS roles,
       (SELECT count(*) FROM dim_company) AS companies,
       (SELECT max(snapshot_date) FROM fct_posting_snapshot) AS as_of,
       (SELECT count(DISTINCT snapshot_date) FROM fct_posting_snapshot) AS snapshots,
       floor(100 * sum(is_remote::INT) / count(*) + 0.5)::INT AS pct_remote,
       floor(100 * sum(has_disclosed_pay::INT) / count(*) + 0.5)::INT AS pct_pay
FROM dim_posting WHERE is_open
