-- uses: posting_skill_lists
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS holders
    FROM (SELECT posting_key, unnest(skill_set) AS skill FROM posting_skill_lists)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings,
       count(*) * (SELECT count(*) FROM posting_skill_lists) / (a.holders * b.holders) AS lift,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM held a JOIN held b ON a.posting_key = b.posting_key AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.holders, b.holders
