-- uses: judged_responses
SELECT token, count(*) AS attempts, count(*) FILTER (good) AS good_attempts,
       count(*) FILTER (status IS NULL) AS timeouts, last_good_at,
       count(*) FILTER (NOT good AND coalesce(fetched_at > last_good_at, true)) AS failures_since
FROM (
    SELECT *, max(fetched_at) FILTER (good) OVER (PARTITION BY token) AS last_good_at
    FROM judged_responses
)
GROUP BY ALL
