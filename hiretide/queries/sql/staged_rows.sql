-- The unified postings, still with the fetch time and hash of their snapshot rows.
-- uses: raw_postings, version_texts, title_seniority, title_leadership, title_family
WITH readings AS (
    SELECT posting_key, payload_hash, 'greenhouse' AS ats, doc ->> '$.title' AS title,
           doc ->> '$.location.name' AS location_raw, doc ->> '$.departments[0].name' AS department,
           doc ->> '$.absolute_url' AS job_url, doc ->> '$.first_published' AS published,
           doc ->> '$.updated_at' AS updated, html_text AS description_text,
           contains(lower(location_raw), 'remote') AS remote
    FROM version_texts
    UNION ALL BY NAME
    SELECT posting_key, payload_hash, 'ashby' AS ats, doc ->> '$.title' AS title,
           doc ->> '$.location' AS location_raw, doc ->> '$.department' AS department,
           doc ->> '$.team' AS team, doc ->> '$.employmentType' AS employment_type,
           doc ->> '$.jobUrl' AS job_url, doc ->> '$.publishedAt' AS published,
           doc ->> '$.compensation.compensationTierSummary' AS compensation_summary,
           plain_text AS description_text, (doc ->> '$.isRemote') = 'true' AS remote
    FROM version_texts
)
SELECT posting_key, snapshot_date, ats, company_token, company_name, segment, posting_id, title,
       location_raw, department, team, employment_type, job_url,
       try_cast(regexp_extract(published, '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AS published_at,
       try_cast(regexp_extract(updated, '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AS updated_at,
       compensation_summary, remote IS TRUE AS is_remote, description_text,
       md5(company_token || '|' || trim(lower(title))) AS requisition_key,
       coalesce(seniority_band, 'unspecified') AS seniority_band, is_people_leadership,
       coalesce(job_family, 'other') AS job_family, fetched_at, payload_hash
FROM raw_postings JOIN readings USING (posting_key, payload_hash, ats)
LEFT JOIN title_seniority USING (title)
LEFT JOIN title_leadership USING (title)
LEFT JOIN title_family USING (title)
