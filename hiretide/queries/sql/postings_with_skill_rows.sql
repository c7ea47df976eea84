-- Each posting's lifecycle with the number of its rows in the skill fact.
-- uses: posting_skill_lists
SELECT posting_key, company_name, title, job_family, location_raw, first_seen_date, last_seen_date,
       snapshots_observed, is_open, days_observed_open, len(skills_history) AS skill_rows
FROM dim_posting JOIN posting_skill_lists USING (posting_key)
