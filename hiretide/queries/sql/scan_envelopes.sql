-- uses: parsed_files
SELECT file_path, coalesce(valid, false) AS valid, snapshot_date, fetched_at, ats, company_name,
       company_token, segment, len(jobs) AS job_count
FROM landing_files LEFT JOIN (SELECT * FROM parsed_files WHERE valid) USING (file_path)
