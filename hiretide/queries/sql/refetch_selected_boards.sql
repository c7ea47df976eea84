-- uses: parsed_files, fetched_envelopes
SELECT file_path,
       CASE WHEN fresh.jobs IS NULL THEN 'kept' WHEN valid IS NULL THEN 'added' ELSE 'replaced' END
           AS outcome,
       len(coalesce(fresh.jobs, parsed_files.jobs)) AS job_count
FROM parsed_files FULL JOIN (
    SELECT format('{}/{}__{}.json', snapshot_date, ats, token) AS file_path, jobs
    FROM fetched_envelopes WHERE 'ashby' IN (ats, token)
) AS fresh USING (file_path)
