-- uses: fct_posting_snapshot
SELECT *, roles / sum(roles) OVER (PARTITION BY snapshot_date) AS role_share
FROM (
    SELECT snapshot_date, job_family, sum(posting_count)::BIGINT AS listings,
           round(sum(requisition_weight))::BIGINT AS roles
    FROM fct_posting_snapshot GROUP BY ALL
)
