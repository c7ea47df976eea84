-- uses: fetched_envelopes
SELECT snapshot_date, boards, count(token) AS good_boards,
       count(*) FILTER (len(jobs) = 0) AS empty_boards, boards - good_boards AS skipped_boards,
       coalesce(sum(len(jobs)), 0)::BIGINT AS postings, skipped_boards > boards / 2 AS failed
FROM (SELECT DISTINCT snapshot_date, (SELECT count(*) FROM companies) AS boards
    FROM board_responses)
LEFT JOIN fetched_envelopes USING (snapshot_date)
GROUP BY snapshot_date, boards
