-- uses: listed_postings
WITH today AS (
    SELECT *, n = min(n) OVER (PARTITION BY company_token, posting_key) AS is_first
    FROM listed_postings WHERE posting_key IS NOT NULL
)
SELECT company_token, snapshot_date, count(is_first) AS open_postings,
       count(*) FILTER (is_first) AS opened,
       count(*) FILTER (NOT is_first AND was_listed IS NULL) AS reopened,
       count(*) FILTER (is_first IS NULL) AS closed
FROM today
FULL JOIN (SELECT company_token, posting_key, n + 1 AS n, true AS was_listed FROM today)
    USING (company_token, posting_key, n)
JOIN snapshot_calendar USING (n)
GROUP BY ALL
