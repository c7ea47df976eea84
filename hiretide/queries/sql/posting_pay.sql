-- The postings that publish a band, with its ends in thousands.
-- uses: dim_posting
SELECT * EXCLUDE (part), part.sign AS currency, try_cast(part.low AS DOUBLE) AS low,
       try_cast(part.high AS DOUBLE) AS high
FROM (
    SELECT *, regexp_extract(
        compensation_summary, '^([$€£])(\d+(?:\.\d+)?)K *[-–] *([$€£])(\d+(?:\.\d+)?)K',
        ['sign', 'low', 'second_sign', 'high']) AS part
    FROM dim_posting
)
WHERE part.sign = part.second_sign AND low <= high
