-- The rows of both fact tables per date.
-- uses: fct_posting_snapshot, fct_posting_skill
SELECT snapshot_date, count(requisition_key) AS posting_rows,
       count(DISTINCT requisition_key) AS roles, count(tagged) AS skill_rows,
       count(DISTINCT tagged) AS tagged_postings
FROM (
    SELECT snapshot_date, requisition_key, NULL AS tagged FROM fct_posting_snapshot
    UNION ALL SELECT snapshot_date, NULL, posting_key FROM fct_posting_skill
)
GROUP BY snapshot_date
