-- Each distinct description with every taxonomy row that matches it.
-- uses: version_texts
SELECT description_text, skill, category AS skill_category, confidence AS match_confidence
FROM (
    SELECT description_text, lower(description_text) AS small
    FROM (SELECT html_text AS description_text FROM version_texts
          UNION SELECT plain_text FROM version_texts)
)
JOIN skills ON try(regexp_matches(small, pattern))
