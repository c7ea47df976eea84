-- uses: staged_rows
WITH kept AS (
    SELECT * FROM staged_rows
    QUALIFY row_number() OVER (
        PARTITION BY posting_key, snapshot_date ORDER BY fetched_at DESC, payload_hash DESC
    ) = 1
)
SELECT n.posting_key, n.snapshot_date, o.snapshot_date AS previous_date,
       [name FOR name IN [
           if(n.compensation_summary IS DISTINCT FROM o.compensation_summary,
              'compensation_summary', NULL),
           if(n.department IS DISTINCT FROM o.department, 'department', NULL),
           if(n.description_text IS DISTINCT FROM o.description_text, 'description_text', NULL),
           if(n.is_remote IS DISTINCT FROM o.is_remote, 'is_remote', NULL),
           if(n.location_raw IS DISTINCT FROM o.location_raw, 'location_raw', NULL),
           if(n.title IS DISTINCT FROM o.title, 'title', NULL)
       ] IF name IS NOT NULL] AS changed_fields,
       o.title AS old_title, n.title AS new_title,
       EXISTS (
           SELECT 1 FROM kept e WHERE e.posting_key = n.posting_key
           AND e.payload_hash = n.payload_hash AND e.snapshot_date < n.snapshot_date
       ) AS is_revert
FROM kept n ASOF JOIN kept o ON n.posting_key = o.posting_key AND n.snapshot_date > o.snapshot_date
WHERE n.payload_hash != o.payload_hash
