-- uses: unified_postings
WITH RECURSIVE held AS (
    SELECT DISTINCT posting_key, requisition_key FROM unified_postings
), reachable AS (
    SELECT posting_key, posting_key AS other FROM held
    UNION
    SELECT b.posting_key, other
    FROM reachable JOIN held a USING (posting_key) JOIN held b USING (requisition_key)
), members AS (
    SELECT posting_key, min(other) AS lineage_key FROM reachable GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT lineage_key, count(DISTINCT posting_key) AS postings,
           count(DISTINCT requisition_key) AS role_keys,
           min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM members JOIN unified_postings USING (posting_key) GROUP BY ALL
) USING (lineage_key)
