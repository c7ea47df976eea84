-- Each posting with what the other three marts hold about it.
-- uses: dim_posting, dim_company, fct_posting_snapshot, fct_posting_skill
SELECT *,
    (SELECT count(*) FROM fct_posting_snapshot WHERE posting_key = p.posting_key) AS fact_rows,
    (SELECT coalesce(sum(requisition_weight), 0) FROM fct_posting_snapshot
     WHERE posting_key = p.posting_key) AS role_days,
    (SELECT count(*) FROM fct_posting_skill WHERE posting_key = p.posting_key) AS skill_rows,
    (SELECT coalesce(sum(open_postings), 0)::BIGINT FROM dim_company
     WHERE company_token = p.company_token) AS company_postings,
    (SELECT coalesce(sum(open_requisitions), 0)::BIGINT FROM dim_company
     WHERE company_token = p.company_token) AS company_roles
FROM dim_posting p
