-- uses: label_counts
SELECT table_name, column_name, label AS bad_value, occurrences FROM label_counts WHERE NOT allowed
