-- uses: dim_posting
SELECT job_family AS family,
       (row_number() OVER (ORDER BY count(*) DESC, job_family))::INT AS position,
       count(*) AS postings, floor(1000 * count(*) / max(count(*)) OVER () + 0.5) / 10 AS bar_pct
FROM dim_posting WHERE is_open GROUP BY job_family
