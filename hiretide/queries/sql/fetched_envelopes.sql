-- The latest good response of each board and day.
-- uses: judged_responses
SELECT * FROM judged_responses WHERE good
QUALIFY row_number() OVER (PARTITION BY snapshot_date, token ORDER BY fetched_at DESC) = 1
