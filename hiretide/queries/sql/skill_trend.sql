-- uses: fct_posting_skill
WITH grid AS (
    SELECT snapshot_date, total, unnest((SELECT list(DISTINCT skill) FROM fct_posting_skill))
        AS skill
    FROM (SELECT snapshot_date, count(DISTINCT posting_key) AS total
        FROM unified_postings GROUP BY ALL)
), counted AS (
    SELECT snapshot_date, skill, count(DISTINCT posting_key) AS postings, postings / total AS share
    FROM grid LEFT JOIN fct_posting_skill USING (snapshot_date, skill)
    GROUP BY snapshot_date, skill, total
)
SELECT *, postings - lag(postings) OVER by_date AS postings_change,
       share - lag(share) OVER by_date AS share_change
FROM counted WINDOW by_date AS (PARTITION BY skill ORDER BY snapshot_date)
