SELECT product_name, line_count, p.total_revenue::DOUBLE AS total_revenue,
       coalesce(round(p.total_revenue / nullif(sum(p.total_revenue) OVER (), 0), 13) >= 0.1, false)
           AS is_whale
FROM {{product_revenue}} p
