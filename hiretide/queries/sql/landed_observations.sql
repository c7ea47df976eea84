-- uses: landed_jobs
SELECT * EXCLUDE (payload) FROM landed_jobs
