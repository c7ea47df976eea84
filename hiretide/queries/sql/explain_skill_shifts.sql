-- uses: fct_posting_snapshot, fct_posting_skill
WITH roles AS (
    SELECT date_trunc('week', snapshot_date)::DATE AS week, requisition_key, f.company_token,
           f.job_family, list_distinct(list(skill)) AS skills
    FROM fct_posting_snapshot f LEFT JOIN fct_posting_skill USING (posting_key, snapshot_date)
    GROUP BY ALL
), steps AS (
    SELECT week AS week_start, lag(week) OVER (ORDER BY week) AS earlier
    FROM (SELECT DISTINCT week FROM roles)
), compared AS (
    SELECT week_start, week = week_start AS is_later, job_family, skills
    FROM roles JOIN steps ON week IN (week_start, earlier)
    QUALIFY count(DISTINCT week) OVER (PARTITION BY week_start, company_token) = 2
), cells AS (
    SELECT *, list_contains(skills, skill)::INT AS has,
           avg(if(is_later, NULL, has)) OVER (PARTITION BY week_start, skill) AS overall,
           avg(if(is_later, NULL, has)) OVER (PARTITION BY week_start, skill, job_family) AS within
    FROM compared JOIN (SELECT DISTINCT week_start, unnest(skills) AS skill FROM compared)
    USING (week_start)
)
SELECT week_start, skill, (sum(has) FILTER (NOT is_later))::BIGINT AS roles_before,
       (sum(has) FILTER (is_later))::BIGINT AS roles_after, any_value(overall) AS share_before,
       avg(has) FILTER (is_later) AS share_after,
       avg(coalesce(within, overall)) FILTER (is_later) AS share_expected
FROM cells GROUP BY ALL
