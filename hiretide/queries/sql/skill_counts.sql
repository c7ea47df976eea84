-- uses: fct_posting_skill
SELECT skill, count(*) AS postings,
       count(DISTINCT posting_key)
           FILTER (snapshot_date = (SELECT max(snapshot_date) FROM unified_postings))
               AS open_postings
FROM fct_posting_skill GROUP BY skill
