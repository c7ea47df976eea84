-- uses: posting_skill_lists
WITH RECURSIVE role_sets AS (
    SELECT first(skill_set ORDER BY last_seen_date DESC, posting_key) AS skill_set
    FROM dim_posting JOIN posting_skill_lists USING (posting_key)
    WHERE requisition_key IS NOT NULL GROUP BY requisition_key
), subsets AS (
    SELECT skill_set, []::VARCHAR[] AS stack FROM role_sets
    UNION ALL
    SELECT skill_set, list_append(stack, skill)
    FROM (SELECT *, unnest(skill_set) AS skill FROM subsets WHERE len(stack) < 5)
    WHERE len(stack) = 0 OR skill > stack[-1]
)
SELECT stack AS skills, len(stack)::INT AS stack_size, count(*) AS roles,
       count(*) / (SELECT count(*) FROM role_sets) AS support
FROM subsets WHERE len(stack) >= 2
GROUP BY stack HAVING count(*) >= 3 AND 200 * count(*) >= (SELECT count(*) FROM role_sets)
