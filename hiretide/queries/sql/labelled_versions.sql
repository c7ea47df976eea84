-- Each version that has a description, with its matches and, if it has any, its latest labels.
-- uses: description_skills
SELECT posting_key, payload_hash, coalesce(found, []) AS matched_skills, review_id,
       coalesce(required_skills, []) AS required, coalesce(preferred_skills, []) AS preferred,
       list_distinct(required || preferred) AS labels
FROM (SELECT *, if(html IS NULL, plain_text, html_text) AS description_text FROM version_texts)
LEFT JOIN (
    SELECT description_text, list(DISTINCT skill ORDER BY skill) AS found
    FROM description_skills GROUP BY ALL
) USING (description_text)
LEFT JOIN (
    SELECT DISTINCT ON (posting_key, payload_hash) * FROM skill_reviews
    ORDER BY reviewed_at DESC, review_id DESC
) USING (posting_key, payload_hash)
WHERE description_text IS NOT NULL
