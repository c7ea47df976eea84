-- uses: open_posting_feed, search_filters
SELECT search_id, posting_key, company, title, location
FROM search_filters JOIN open_posting_feed
ON (family = only_family AND seniority = only_seniority AND list_contains(skills, only_skill)
    AND list_contains(only_families, family) AND (remote OR NOT remote_only)
    AND (pay != '' OR NOT pay_only)
    AND contains(lower(concat(title, ' ', company, ' ', location)), needle)) IS NOT FALSE
