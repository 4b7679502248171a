-- All product names in the order of their revenue.
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_name) AS position,
       product_name, total_revenue
FROM {{product_revenue}}
