-- Every job of the envelopes that the responses give.
-- uses: fetched_envelopes
SELECT snapshot_date, fetched_at, ats, name AS company_name, token AS company_token, segment,
       job ->> '$.id' AS posting_id, token || ':' || posting_id AS posting_key,
       coalesce(job::VARCHAR, 'null') AS payload, md5(payload) AS payload_hash
FROM (SELECT * EXCLUDE (jobs), unnest(jobs) AS job FROM fetched_envelopes)
