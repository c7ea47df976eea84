WITH attempts AS (
    SELECT *, CASE WHEN status // 100 = 2 AND json_valid(body) THEN body END AS doc,
           ats IN ('greenhouse', 'ashby') AS supported
    FROM (FROM board_responses UNION ALL BY NAME FROM board_probes)
), recent AS (
    SELECT token, ats, supported, fetched_at, status,
           CASE WHEN json_type(doc, '$.jobs') = 'ARRAY' THEN json_array_length(doc, '$.jobs')
                WHEN NOT supported AND json_type(doc) = 'ARRAY' THEN json_array_length(doc)
                WHEN ats = 'ashby' AND json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.jobs')
                THEN 0 END::BIGINT AS postings
    FROM attempts
    QUALIFY dense_rank() OVER (PARTITION BY token, ats ORDER BY fetched_at::DATE DESC) <= 3
), states AS (
    SELECT DISTINCT ON (token, ats) * FROM recent
    WHERE postings IS NOT NULL OR status IN (404, 410)
    ORDER BY fetched_at::DATE DESC, postings IS NULL, fetched_at DESC, postings DESC
), answers AS (
    SELECT DISTINCT ON (token) token, s.ats AS answering_ats, fetched_at AS last_good_at, postings
    FROM states s LEFT JOIN companies c USING (token)
    WHERE postings IS NOT NULL
    ORDER BY s.ats IS DISTINCT FROM c.ats, supported DESC, fetched_at DESC, s.ats DESC
)
SELECT token, ats AS listed_ats, answering_ats, last_good_at, postings,
       CASE WHEN ats IS NULL THEN 'untracked'
            WHEN ats NOT IN ('greenhouse', 'ashby') THEN 'unsupported'
            WHEN ats = answering_ats THEN if(postings = 0, 'empty', 'live')
            WHEN answering_ats IS NOT NULL THEN 'moved'
            WHEN (token, ats) IN (SELECT (token, ats) FROM states) THEN 'gone'
            ELSE 'silent' END AS finding
FROM companies FULL JOIN answers USING (token)
