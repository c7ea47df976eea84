-- uses: listed_postings
WITH absences AS (
    SELECT company_token, snapshot_date, n,
           n - row_number() OVER (PARTITION BY company_token ORDER BY n) AS run
    FROM (SELECT company_token, min(n) AS joined FROM listed_postings GROUP BY ALL)
    JOIN snapshot_calendar ON n > joined
    ANTI JOIN listed_postings USING (company_token, n)
), outages AS (
    SELECT company_token, min(snapshot_date) AS first_missing, max(snapshot_date) AS last_missing,
           count(*) AS dates_missed, max(n) = (SELECT max(n) FROM snapshot_calendar) AS ongoing,
           min(n) - 1 AS day_before, max(n) + 1 AS day_after
    FROM absences GROUP BY company_token, run
)
SELECT o.company_token, first_missing, last_missing, dates_missed, ongoing,
       count(b.posting_key) AS postings_before,
       CASE WHEN NOT ongoing THEN count(a.posting_key) END AS postings_back
FROM outages o
JOIN listed_postings b ON b.company_token = o.company_token AND b.n = day_before
LEFT JOIN listed_postings a
    ON a.company_token = o.company_token AND a.n = day_after AND a.posting_key = b.posting_key
GROUP BY 1, 2, 3, 4, 5
