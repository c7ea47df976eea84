-- uses: unified_postings
SELECT trim(lower(title)) AS role_title, count(*) AS posting_days
FROM unified_postings WHERE title IS NOT NULL
GROUP BY role_title QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
