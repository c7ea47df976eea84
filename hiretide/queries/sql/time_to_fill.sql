-- uses: dim_posting
SELECT job_family, count(*) AS closed_postings, avg(days_observed_open) AS mean_days,
       median(days_observed_open) AS median_days
FROM dim_posting WHERE NOT is_open GROUP BY ALL
