-- Each stored version once, with both kinds of description as plain text.
WITH decoded AS (
    SELECT DISTINCT posting_key, payload_hash,
           CASE WHEN json_valid(payload) THEN payload END AS doc,
           (doc ->> '$.content').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
               .replace('&#39;', '''').replace('&nbsp;', ' ').replace('&amp;', '&') AS html
    FROM store_payloads WHERE posting_key IS NOT NULL
)
SELECT *,
       nullif(html.regexp_replace('<[^>]*>', ' ', 'g').regexp_replace('\s+', ' ', 'g').trim(), '')
           AS html_text,
       nullif(trim(doc ->> '$.descriptionPlain'), '') AS plain_text
FROM decoded
