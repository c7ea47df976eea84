-- uses: labelled_versions
SELECT skill, skill IN (SELECT skill FROM skills) AS in_taxonomy,
       count(*) FILTER (skill IN matched_skills AND skill IN labels) AS agreed,
       count(*) FILTER (skill NOT IN labels) AS matched_only,
       count(*) FILTER (skill NOT IN matched_skills) AS labelled_only,
       agreed / nullif(agreed + matched_only, 0) AS match_precision,
       agreed / nullif(agreed + labelled_only, 0) AS match_recall
FROM (
    SELECT unnest(list_distinct(matched_skills || labels)) AS skill, matched_skills, labels
    FROM labelled_versions WHERE review_id IS NOT NULL
    UNION ALL SELECT skill, NULL, NULL FROM skills
)
GROUP BY skill
