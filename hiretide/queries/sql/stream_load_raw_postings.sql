-- uses: raw_postings
SELECT snapshot_date, company_token, count(*) AS raw_rows, count(DISTINCT posting_id) AS postings,
       sum(strlen(payload))::BIGINT AS payload_bytes
FROM raw_postings GROUP BY ALL
