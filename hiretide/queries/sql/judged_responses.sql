-- The distinct responses of tracked boards, with their jobs and whether they are good.
SELECT snapshot_date, fetched_at, ats, token, name, segment, status,
       coalesce(status BETWEEN 200 AND 299 AND ats IN ('greenhouse', 'ashby')
                AND json_type(doc) = 'OBJECT'
                AND (json_type(doc, '$.jobs') = 'ARRAY'
                     OR (ats = 'ashby' AND NOT json_exists(doc, '$.jobs'))), false) AS good,
       json_extract(doc, '$.jobs[*]') AS jobs
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM board_responses)
JOIN companies USING (ats, token)
