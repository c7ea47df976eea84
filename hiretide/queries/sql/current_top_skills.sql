-- uses: skill_counts
SELECT (row_number() OVER (ORDER BY open_postings DESC, skill))::INT AS position, skill,
       open_postings AS postings
FROM skill_counts WHERE open_postings > 0 QUALIFY position <= 16
