SELECT position, product_name, total_revenue::DOUBLE AS total_revenue,
       format('${:,.2f}', round(ranking.total_revenue, 2)::DOUBLE) AS label
FROM {{product_ranking}} ranking
WHERE position <= 10
