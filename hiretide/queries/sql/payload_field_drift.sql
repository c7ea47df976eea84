-- uses: raw_postings
WITH versions AS (
    SELECT ats, posting_key, payload_hash, CASE WHEN json_valid(payload) THEN payload END AS doc,
           min(snapshot_date) AS since, max(snapshot_date) AS until
    FROM raw_postings GROUP BY ALL
), fields AS (
    SELECT ats, since, until, field_name,
           CASE json_type(doc, '$."' || field_name || '"')
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM versions)
)
SELECT ats, field_name, json_type, count(*) AS versions, min(since) AS first_date,
       max(until) AS last_date,
       count(*) / (SELECT count(*) FROM versions v WHERE v.ats = fields.ats) AS share
FROM fields GROUP BY ats, field_name, json_type
