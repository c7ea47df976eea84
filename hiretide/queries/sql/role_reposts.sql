-- uses: dim_posting
SELECT n.posting_key, o.posting_key AS previous_key, requisition_key,
       n.first_seen_date - o.last_seen_date AS gap_days,
       n.location_raw IS NOT DISTINCT FROM o.location_raw AS same_location
FROM dim_posting n JOIN dim_posting o USING (requisition_key)
WHERE gap_days BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY n.posting_key ORDER BY gap_days, o.posting_key) = 1
