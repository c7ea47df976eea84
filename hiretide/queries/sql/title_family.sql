-- The job families with their title patterns, in order of precedence.
-- uses: stored_titles
SELECT title, coalesce(arg_min(family, precedence), 'other') AS job_family
FROM stored_titles LEFT JOIN (VALUES
    (1, 'analytics engineering', 'analytics engineer'),
    (2, 'data science', 'data (scientist|science)'),
    (3, 'ml engineering', '\b(machine learning|ml|ai) engineer'),
    (4, 'research', '\bresearch (scientist|engineer)'),
    (5, 'data engineering', 'data engineer'),
    (6, 'analytics', '(data|business|bi|financial|quantitative) analyst'),
    (7, 'analytics', '\b(analytics|bizops|business (intelligence|operations))\b'),
    (8, 'solutions engineering',
        '(solutions?|sales|field|forward deployed|partner) (architect|engineer)'),
    (9, 'customer success', 'customer (success|engineer)|technical account|support engineer'),
    (10, 'security', '\b(security|infosec|trust and safety|privacy)\b'),
    (11, 'infrastructure',
        '\b(sre|site reliability|infrastructure|platform|devops|systems) engineer'),
    (12, 'software engineering',
        '(software|back.?end|front.?end|full.?stack|mobile|ios|android|web) engineer'),
    (13, 'product', 'product (manager|management|lead)'),
    (14, 'design', '\b(designer|design|ux|ui)\b'),
    (15, 'sales', 'account (executive|manager)|sales|revenue|deal desk|business development'),
    (16, 'people', 'recruiter|recruiting|people|talent|hr\b|compensation'),
    (17, 'marketing', 'marketing|growth|brand|content|communications'),
    (18, 'legal', '\b(counsel|legal|attorney|paralegal|compliance)\b'),
    (19, 'finance', '\b(finance|accounting|controller|treasury|fp&a|audit)\b'),
    (20, 'operations', '\b(operations|(program|project) manager|chief of staff|strategy)\b'),
    (21, 'software engineering', '\bengineer\b')
) AS rules(precedence, family, pattern) ON regexp_matches(small, pattern)
GROUP BY title
