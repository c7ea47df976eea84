-- uses: fct_posting_snapshot
SELECT * FROM fct_posting_snapshot
