-- uses: unified_postings, description_skills
SELECT posting_key, snapshot_date, company_token, job_family, seniority_band, is_remote, skill,
       skill_category, match_confidence, 1 AS mention_count
FROM unified_postings JOIN description_skills USING (description_text)
