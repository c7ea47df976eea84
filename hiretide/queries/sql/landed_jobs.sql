-- Every job of a valid file, with its compact text.
-- uses: parsed_files
SELECT * EXCLUDE (job), job ->> '$.id' AS posting_id,
       company_token || ':' || posting_id AS posting_key,
       coalesce(job::VARCHAR, 'null') AS payload, md5(payload) AS payload_hash
FROM (SELECT * EXCLUDE (file_path, valid, jobs), unnest(jobs) AS job FROM parsed_files WHERE valid)
