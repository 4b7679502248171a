WITH overall AS (FROM {{top_products_report}}), account AS (FROM {{customer_top_products}})
SELECT coalesce(overall.product_name, account.product_name) AS product_name,
       total_revenue, total_quantity
FROM overall
FULL JOIN account ON overall.product_name IS NOT DISTINCT FROM account.product_name
