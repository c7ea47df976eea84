-- uses: posting_skill_lists
SELECT posting_key, company_name AS company, title, job_family AS family,
       seniority_band AS seniority, ifnull(location_raw, '') AS location, is_remote AS remote,
       ifnull(compensation_summary, '') AS pay, job_url AS url,
       timezone('UTC', published_at)::DATE AS published, days_since_published AS age,
       skills_history AS skills
FROM dim_posting JOIN posting_skill_lists USING (posting_key) WHERE is_open
