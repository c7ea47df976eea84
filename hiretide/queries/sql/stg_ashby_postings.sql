-- uses: unified_postings
SELECT * EXCLUDE (requisition_key, seniority_band, is_people_leadership, job_family)
FROM unified_postings WHERE ats = 'ashby'
