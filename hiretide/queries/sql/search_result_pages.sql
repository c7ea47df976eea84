-- uses: posting_search
WITH keyed AS (
    SELECT *, CASE WHEN sort_by = 'age' THEN age END AS by_number,
           icu_sort_key(CASE sort_by
               WHEN 'age' THEN NULL WHEN 'title' THEN title WHEN 'family' THEN family
               WHEN 'seniority' THEN seniority WHEN 'location' THEN location WHEN 'pay' THEN pay
               ELSE company END, 'en') AS by_text
    FROM (SELECT search_id, posting_key FROM posting_search)
    JOIN open_posting_feed USING (posting_key) JOIN search_filters USING (search_id)
)
SELECT search_id,
       (row_number() OVER (
           PARTITION BY search_id
           ORDER BY if(ascending, by_number, NULL), if(ascending, by_text, NULL),
                    by_number DESC NULLS FIRST, by_text DESC NULLS FIRST, company, title,
                    posting_key
       ))::INT AS position,
       posting_key, company, title, family, seniority, location, pay, age, skills[:8] AS skills,
       count(*) OVER (PARTITION BY search_id) AS total_matches
FROM keyed QUALIFY position <= 400
