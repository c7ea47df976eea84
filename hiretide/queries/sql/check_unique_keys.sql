-- uses: key_counts
SELECT * FROM key_counts WHERE occurrences > 1
