-- uses: dim_posting
WITH roles AS (
    SELECT DISTINCT ON (d.requisition_key) d.job_family, posting_key, d.title
    FROM dim_posting d JOIN attribute_rows USING (posting_key)
    ANTI JOIN skill_reviews USING (posting_key)
    WHERE is_open AND d.requisition_key IS NOT NULL AND description_text IS NOT NULL
    ORDER BY d.requisition_key, md5(posting_key), posting_key
)
SELECT job_family,
       (row_number() OVER (PARTITION BY job_family ORDER BY md5(posting_key), posting_key))::INT
           AS position,
       posting_key, title, count(*) OVER (PARTITION BY job_family) AS family_roles
FROM roles QUALIFY position <= 15
