-- Managers of things overrule the words of people-management titles.
-- uses: stored_titles
SELECT title,
       CASE WHEN regexp_matches(
                small, '\b(product|program|project|account|success|community) manager\b')
            THEN false
            ELSE regexp_matches(small, '\b(manager|management|head of|director|vp|chief)\b')
       END AS is_people_leadership
FROM stored_titles
