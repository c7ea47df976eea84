-- How often each required column is null, per row key. Zero counts are included.
-- uses: raw_postings, dim_company, dim_posting, fct_posting_snapshot, fct_posting_skill
SELECT table_name, cell.key AS column_name, row_key, count(*) FILTER (cell.value) AS null_rows
FROM (
    SELECT 'raw_postings' AS table_name, company_token AS row_key, unnest(map_entries(MAP {
        'posting_id': posting_id IS NULL, 'snapshot_date': snapshot_date IS NULL,
        'payload': payload IS NULL})) AS cell
    FROM raw_postings
    UNION ALL SELECT 'skills', skill, unnest(map_entries(MAP {
        'skill': skill IS NULL, 'category': category IS NULL, 'pattern': pattern IS NULL}))
    FROM skills
    UNION ALL SELECT 'dim_company', company_token, unnest(map_entries(MAP {
        'company_token': company_token IS NULL}))
    FROM dim_company
    UNION ALL SELECT 'dim_posting', posting_key, unnest(map_entries(MAP {
        'posting_key': posting_key IS NULL, 'company_token': company_token IS NULL,
        'title': title IS NULL, 'is_open': is_open IS NULL,
        'first_seen_date': first_seen_date IS NULL}))
    FROM dim_posting
    UNION ALL SELECT 'fct_posting_snapshot', posting_key, unnest(map_entries(MAP {
        'posting_key': posting_key IS NULL, 'snapshot_date': snapshot_date IS NULL,
        'requisition_weight': requisition_weight IS NULL}))
    FROM fct_posting_snapshot
    UNION ALL SELECT 'fct_posting_skill', posting_key, unnest(map_entries(MAP {
        'posting_key': posting_key IS NULL, 'skill': skill IS NULL}))
    FROM fct_posting_skill
)
GROUP BY ALL
