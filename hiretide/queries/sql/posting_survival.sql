-- uses: dim_posting
SELECT *,
       product(1 - closed / at_risk) OVER (PARTITION BY job_family ORDER BY duration_days)
           AS survival
FROM (
    SELECT job_family, last_seen_date - first_seen_date AS duration_days,
           (sum(count(*)) OVER (PARTITION BY job_family ORDER BY duration_days DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (NOT is_open) AS closed, count(*) FILTER (is_open) AS still_open
    FROM dim_posting WHERE first_seen_date > (SELECT min(snapshot_date) FROM staged_rows)
    GROUP BY job_family, duration_days
)
