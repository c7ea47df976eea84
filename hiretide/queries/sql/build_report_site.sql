-- uses: family_counts, top_companies, top_skills
SELECT *, floor(1000 * postings / max(postings) OVER (PARTITION BY panel) + 0.5) / 10 AS bar_pct
FROM (
    SELECT 'families' AS panel, position, family AS label, postings FROM family_counts
    UNION ALL SELECT 'companies', position, company, postings FROM top_companies
    UNION ALL SELECT 'skills', position, skill, postings FROM top_skills
)
