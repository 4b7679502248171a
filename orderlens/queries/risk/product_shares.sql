SELECT product_name, p.total_revenue::DOUBLE AS total_revenue,
       100 * p.total_revenue / nullif(sum(p.total_revenue) OVER (), 0) AS revenue_share
FROM {{product_revenue}} p
