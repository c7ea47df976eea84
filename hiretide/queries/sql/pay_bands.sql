-- uses: posting_pay
SELECT currency, job_family, seniority_band, count(*) AS postings, min(low) AS lowest,
       max(high) AS highest, median((low + high) / 2) AS median_midpoint
FROM posting_pay GROUP BY ALL
