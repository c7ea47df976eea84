-- uses: stg_greenhouse_postings, stg_ashby_postings
-- uses: dim_posting, dim_company, fct_posting_snapshot, fct_posting_skill
SELECT if(kind = 'view', 'staging', 'marts') AS layer, *
FROM (
    SELECT 'stg_greenhouse_postings' AS object_name, 'view' AS kind, count(*) AS row_count,
           18 AS column_count, count(DISTINCT company_token) AS companies
    FROM stg_greenhouse_postings
    UNION ALL SELECT 'stg_ashby_postings', 'view', count(*), 18, count(DISTINCT company_token)
    FROM stg_ashby_postings
    UNION ALL SELECT 'unified_postings', 'view', count(*), 22, count(DISTINCT company_token)
    FROM unified_postings
    UNION ALL SELECT 'dim_posting', 'table', count(*), 26, count(DISTINCT company_token)
    FROM dim_posting
    UNION ALL SELECT 'dim_company', 'table', count(*), 14, count(DISTINCT company_token)
    FROM dim_company
    UNION ALL SELECT 'fct_posting_snapshot', 'table', count(*), 11, count(DISTINCT company_token)
    FROM fct_posting_snapshot
    UNION ALL SELECT 'fct_posting_skill', 'table', count(*), 10, count(DISTINCT company_token)
    FROM fct_posting_skill
)
