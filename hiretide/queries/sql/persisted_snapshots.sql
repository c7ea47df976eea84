-- The store's snapshots once the landed days have replaced theirs.
-- uses: landed_observations
SELECT * FROM store_snapshots
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM parsed_files WHERE valid)
UNION ALL BY NAME
SELECT * FROM landed_observations
