SELECT company_name, a.monetary::DOUBLE AS monetary,
       100 * a.monetary / nullif(sum(a.monetary) OVER (), 0) AS revenue_share
FROM {{account_spend}} a
