WITH daily AS (
    SELECT company_token, snapshot_date, ats, company_name, segment FROM store_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY company_token, snapshot_date
            ORDER BY fetched_at DESC, ats, company_name, segment
    ) = 1
), runs AS (
    SELECT company_token, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           ats, company_name, segment
    FROM (
        SELECT *, row_number() OVER (PARTITION BY company_token ORDER BY snapshot_date)
                - row_number() OVER (
                      PARTITION BY company_token, ats, company_name, segment ORDER BY snapshot_date
                  ) AS run
        FROM daily
    )
    GROUP BY company_token, ats, company_name, segment, run
)
SELECT *, lead(first_date) OVER in_order IS NULL AS is_current,
       ats != lag(ats, 1, ats) OVER in_order AS moved_vendor
FROM runs WINDOW in_order AS (PARTITION BY company_token ORDER BY first_date)
