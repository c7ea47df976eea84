-- Every landed file with whatever can be read of its envelope.
SELECT file_path,
       CASE WHEN regexp_full_match(doc ->> '$.snapshot_date', '\d{4}-\d\d-\d\d')
            THEN try_cast(doc ->> '$.snapshot_date' AS DATE) END AS snapshot_date,
       CASE WHEN regexp_matches(doc ->> '$.fetched_at', ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
            THEN try_cast(doc ->> '$.fetched_at' AS TIMESTAMPTZ) END AS fetched_at,
       doc ->> '$.ats' AS ats, doc ->> '$.company_name' AS company_name,
       doc ->> '$.company_token' AS company_token, doc ->> '$.segment' AS segment,
       CASE WHEN json_type(doc, '$.jobs') = 'ARRAY' THEN json_extract(doc, '$.jobs[*]') END AS jobs,
       snapshot_date IS NOT NULL AND fetched_at IS NOT NULL AND ats IS NOT NULL
           AND company_name IS NOT NULL AND company_token IS NOT NULL AND jobs IS NOT NULL AS valid
FROM (SELECT file_path, CASE WHEN json_valid(file_text) THEN file_text END AS doc
    FROM landing_files)
