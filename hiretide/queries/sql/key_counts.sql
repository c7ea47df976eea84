-- How often each primary key value occurs.
-- uses: dim_company, dim_posting
SELECT *, count(key_value) AS occurrences
FROM (
    SELECT 'dim_company' AS table_name, 'company_token' AS column_name, company_token AS key_value
    FROM dim_company
    UNION ALL SELECT 'dim_posting', 'posting_key', posting_key FROM dim_posting
    UNION ALL SELECT 'skills', 'skill', skill FROM skills
)
GROUP BY ALL
