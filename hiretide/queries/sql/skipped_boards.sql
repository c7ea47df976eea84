-- uses: fetched_envelopes
SELECT snapshot_date, ats, token, fetched_at,
       CASE WHEN fetched_at IS NULL THEN 'no response' WHEN status IS NULL THEN 'timeout'
            WHEN status // 100 != 2 THEN 'HTTP ' || status
            WHEN ats NOT IN ('greenhouse', 'ashby') THEN 'unsupported vendor'
            WHEN try(json_type(body)) = 'OBJECT' THEN 'no list of jobs'
            ELSE 'body is no JSON object' END AS reason
FROM (
    SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM board_responses)) AS snapshot_date
    FROM companies
)
ANTI JOIN fetched_envelopes USING (snapshot_date, token)
LEFT JOIN board_responses USING (snapshot_date, ats, token)
QUALIFY row_number() OVER (PARTITION BY snapshot_date, token ORDER BY fetched_at DESC) = 1
