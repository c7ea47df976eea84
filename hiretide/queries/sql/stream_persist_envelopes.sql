-- uses: landed_observations
SELECT *, (posting_key IS NOT NULL)::BIGINT AS stored_payloads FROM landed_observations
