-- uses: dim_company
SELECT (row_number() OVER (ORDER BY open_postings DESC, company_name, company_token, segment))::INT
           AS position,
       company_token, company_name AS company, open_postings AS postings,
       pct_with_pay_disclosed AS pay, pct_remote AS remote
FROM dim_company QUALIFY position <= 12
