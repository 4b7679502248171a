SELECT row_number() OVER so_far AS position, company_name, a.monetary::DOUBLE AS monetary,
       (sum(a.monetary) OVER so_far)::DOUBLE AS cumulative_revenue,
       100 * cumulative_revenue / nullif(sum(a.monetary) OVER (), 0) AS cumulative_share
FROM {{account_spend}} a
WHERE a.monetary IS NOT NULL
WINDOW so_far AS (ORDER BY a.monetary DESC, company_name ROWS UNBOUNDED PRECEDING)
