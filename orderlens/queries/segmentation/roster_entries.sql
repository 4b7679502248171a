-- The printed parts of each account's roster line, and its place within its segment.
SELECT segment, rfm_code,
       format('{} ({} Companies)', upper(segment), segment_size) AS heading,
       coalesce(company_name, '') AS name,
       coalesce(format('${:,.2f}', monetary), '') AS spend,
       row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, company_name) AS place
FROM {{segment_roster}}
