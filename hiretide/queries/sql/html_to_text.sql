-- uses: version_texts
SELECT posting_key, payload_hash, html_text AS description_text
FROM version_texts WHERE html IS NOT NULL
