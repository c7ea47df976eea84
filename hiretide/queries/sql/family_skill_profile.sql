-- uses: posting_skill_lists
WITH market AS (
    SELECT job_family, skill_set, count(*) OVER () AS market_size,
           count(*) OVER (PARTITION BY job_family) AS family_size
    FROM dim_posting JOIN posting_skill_lists USING (posting_key) WHERE is_open
)
SELECT job_family,
       (row_number() OVER (PARTITION BY job_family ORDER BY count(*) DESC, skill))::INT AS position,
       skill, count(*) AS postings, count(*) / family_size AS share,
       share / (sum(count(*)) OVER (PARTITION BY skill) / market_size) AS lift
FROM (SELECT *, unnest(skill_set) AS skill FROM market)
GROUP BY job_family, skill, family_size, market_size QUALIFY position <= 10
