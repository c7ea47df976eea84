-- uses: role_reposts
WITH RECURSIVE chains AS (
    SELECT posting_key, posting_key AS root_key, 0 AS depth, first_seen_date AS search_started
    FROM dim_posting ANTI JOIN role_reposts USING (posting_key)
    UNION ALL
    SELECT r.posting_key, root_key, depth + 1, search_started
    FROM chains JOIN role_reposts r ON r.previous_key = chains.posting_key
)
SELECT chains.*, last_seen_date - search_started AS days_searching
FROM chains JOIN dim_posting USING (posting_key)
