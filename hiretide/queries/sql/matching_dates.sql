-- The dates on which a posting's own row passes a saved search.
-- uses: unified_postings, description_skills, search_filters
SELECT DISTINCT search_id, posting_key, snapshot_date AS matched_on
FROM unified_postings
LEFT JOIN (SELECT description_text, list(skill) AS named FROM description_skills GROUP BY ALL)
    USING (description_text)
JOIN search_filters
ON (job_family = only_family AND seniority_band = only_seniority
    AND list_contains(coalesce(named, []), only_skill) AND list_contains(only_families, job_family)
    AND (is_remote OR NOT remote_only)
        AND (coalesce(compensation_summary, '') != '' OR NOT pay_only)
    AND contains(lower(concat(title, ' ', company_name, ' ', location_raw)), needle)) IS NOT FALSE
