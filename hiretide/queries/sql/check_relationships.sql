-- uses: foreign_key_counts
SELECT table_name, column_name, key_value AS orphan_value, child_rows AS orphan_rows
FROM foreign_key_counts WHERE NOT has_parent
