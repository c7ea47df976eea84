-- uses: unified_postings
SELECT week_start, job_family, len(ages) AS posting_days,
       ages[ceil(len(ages) * 0.50)::BIGINT] AS p50, ages[ceil(len(ages) * 0.90)::BIGINT] AS p90,
       ages[ceil(len(ages) * 0.99)::BIGINT] AS p99
FROM (
    SELECT date_trunc('week', snapshot_date)::DATE AS week_start, job_family,
           list_sort(list(snapshot_date - timezone('UTC', published_at)::DATE)) AS ages
    FROM unified_postings WHERE published_at IS NOT NULL GROUP BY ALL
)
