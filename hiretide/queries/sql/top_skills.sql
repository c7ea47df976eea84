-- uses: skill_counts
SELECT (row_number() OVER (ORDER BY postings DESC, skill))::INT AS position, skill, postings
FROM skill_counts QUALIFY position <= 16
