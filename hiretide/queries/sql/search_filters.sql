-- The saved searches, with null for every filter that is switched off.
SELECT search_id,
       lower(regexp_replace(coalesce(search_text, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS needle,
       nullif(family, '') AS only_family, nullif(seniority, '') AS only_seniority,
       nullif(skill, '') AS only_skill, remote_only IS TRUE AS remote_only,
       pay_only IS TRUE AS pay_only,
       CASE WHEN data_only THEN ['analytics', 'analytics engineering', 'data engineering',
                                 'data science', 'ml engineering', 'research'] END AS only_families,
       sort_by, sort_ascending IS NOT FALSE AS ascending
FROM saved_searches
