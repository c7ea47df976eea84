-- The store's payloads once the landed days have added theirs.
-- uses: new_payload_versions
SELECT * FROM store_payloads UNION ALL SELECT * FROM new_payload_versions
