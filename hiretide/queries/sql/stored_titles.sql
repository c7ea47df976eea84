-- Every title once, also in lower case.
SELECT title, lower(title) AS small
FROM (SELECT DISTINCT try(payload ->> '$.title') AS title FROM store_payloads)
WHERE title IS NOT NULL
