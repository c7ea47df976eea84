-- uses: dim_posting, fct_posting_skill
SELECT posting_key,
       coalesce(list(skill ORDER BY skill) FILTER (skill IS NOT NULL), []) AS skills_history,
       coalesce(list(DISTINCT skill ORDER BY skill) FILTER (snapshot_date = last_seen_date), [])
           AS skill_set
FROM dim_posting LEFT JOIN fct_posting_skill USING (posting_key)
GROUP BY posting_key
