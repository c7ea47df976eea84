-- uses: fetched_envelopes
SELECT snapshot_date, token AS company_token, name AS company_name, ats, segment, fetched_at,
       len(jobs) AS posting_count, [job ->> '$.id' FOR job IN jobs] AS job_ids
FROM fetched_envelopes
