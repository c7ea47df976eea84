-- Whether each fetched date may be committed.
-- uses: ingest_health, fetched_jobs
SELECT snapshot_date, good_boards AS boards, postings,
       CASE WHEN failed THEN 'boards_failed'
            WHEN count(DISTINCT posting_key) FILTER ((payload ->> '$.title') IS NOT NULL) < postings
            THEN 'tests_failed' ELSE 'committed' END AS outcome
FROM ingest_health LEFT JOIN fetched_jobs USING (snapshot_date)
GROUP BY snapshot_date, good_boards, postings, failed
