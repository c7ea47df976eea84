-- How often each label occurs, and whether it is allowed.
-- uses: dim_posting, fct_posting_skill
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'dim_posting' AS table_name, 'job_family' AS column_name, job_family AS label,
           job_family IN (
               'analytics engineering', 'data science', 'ml engineering', 'research',
               'data engineering', 'analytics', 'solutions engineering', 'customer success',
               'security', 'infrastructure', 'software engineering', 'product', 'design', 'sales',
               'people', 'marketing', 'legal', 'finance', 'operations', 'other') AS allowed
    FROM dim_posting
    UNION ALL SELECT 'dim_posting', 'seniority_band', seniority_band, seniority_band IN (
        'intern', 'entry', 'mid', 'senior', 'staff+', 'executive', 'unspecified')
    FROM dim_posting
    UNION ALL SELECT 'fct_posting_skill', 'match_confidence', match_confidence,
        match_confidence IN ('high', 'medium', 'low')
    FROM fct_posting_skill
    UNION ALL SELECT 'skills', 'confidence', confidence, confidence IN ('high', 'medium', 'low')
    FROM skills
)
GROUP BY ALL
