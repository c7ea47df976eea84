-- uses: raw_postings
SELECT * EXCLUDE (posting_key, payload_hash, payload), md5(payload) AS payload_md5,
       strlen(payload) AS payload_bytes
FROM raw_postings
