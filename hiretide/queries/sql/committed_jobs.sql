-- The jobs of the dates that pass their tests.
-- uses: tested_days
SELECT fetched_jobs.* FROM fetched_jobs JOIN tested_days USING (snapshot_date)
WHERE outcome = 'committed'
