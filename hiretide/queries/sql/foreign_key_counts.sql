-- How often each foreign key value occurs, and whether it has a parent.
-- uses: dim_company, dim_posting, fct_posting_snapshot, fct_posting_skill
SELECT *, count(*) AS child_rows
FROM (
    SELECT 'dim_posting' AS table_name, 'company_token' AS column_name, company_token AS key_value,
           company_token IN (SELECT company_token FROM dim_company) AS has_parent
    FROM dim_posting
    UNION ALL SELECT 'fct_posting_snapshot', 'posting_key', posting_key,
        posting_key IN (SELECT posting_key FROM dim_posting)
    FROM fct_posting_snapshot
    UNION ALL SELECT 'fct_posting_skill', 'posting_key', posting_key,
        posting_key IN (SELECT posting_key FROM dim_posting)
    FROM fct_posting_skill
    UNION ALL SELECT 'fct_posting_skill', 'skill', skill, skill IN (SELECT skill FROM skills)
    FROM fct_posting_skill
)
GROUP BY ALL
