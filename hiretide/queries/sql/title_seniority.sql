-- The seniority bands with their title words, in order of precedence.
-- uses: stored_titles
SELECT title, coalesce(arg_min(band, precedence), 'unspecified') AS seniority_band
FROM stored_titles LEFT JOIN (VALUES
    (1, 'intern', 'intern|internship'),
    (2, 'entry', 'new grad|university grad'),
    (3, 'executive', 'vp|vice president|head of|director|chief'),
    (4, 'staff+', 'principal|staff|distinguished|fellow'),
    (5, 'senior', 'senior|sr|lead'),
    (6, 'entry', 'junior|jr|associate|entry'),
    (7, 'unspecified', 'manager|head'),
    (8, 'mid', 'ii|iii|2|3'),
    (9, 'entry', 'i|1')
) AS rules(precedence, band, phrases) ON regexp_matches(small, '\b(' || phrases || ')\b')
GROUP BY title
