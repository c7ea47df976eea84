-- uses: required_cells, key_counts, label_counts, foreign_key_counts
-- uses: check_posting_grain, check_skill_grain
SELECT kind, table_name, column_name, sum(n)::BIGINT AS violations, violations = 0 AS passed,
       sum(sum(n)) OVER () = 0 AS published
FROM (
    SELECT 'not_null' AS kind, table_name, column_name, null_rows AS n FROM required_cells
    UNION ALL SELECT 'unique', table_name, column_name, if(occurrences > 1, 1, 0) FROM key_counts
    UNION ALL SELECT 'accepted_values', table_name, column_name, if(NOT allowed, 1, 0)
    FROM label_counts
    UNION ALL SELECT 'relationships', table_name, column_name, if(NOT has_parent, child_rows, 0)
    FROM foreign_key_counts
    UNION ALL SELECT 'grain', 'fct_posting_snapshot', '', count(*) FROM check_posting_grain
    UNION ALL SELECT 'grain', 'fct_posting_skill', '', count(*) FROM check_skill_grain
    UNION ALL SELECT 'weight_sum', 'fct_posting_snapshot', '',
           count(*) FILTER (abs(total - 1) > 1e-6)
    FROM (
        SELECT sum(requisition_weight) AS total
        FROM fct_posting_snapshot GROUP BY snapshot_date, requisition_key
    )
)
GROUP BY kind, table_name, column_name
