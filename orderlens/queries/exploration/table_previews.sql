SELECT 'products' AS table_name, row_number() OVER (ORDER BY product_id, product_name) AS position,
       product_id, product_name, NULL::BIGINT AS quantity
FROM products
QUALIFY position <= 5
UNION ALL
SELECT 'order_details', row_number() OVER (ORDER BY product_id, quantity) AS position,
       product_id, NULL, quantity
FROM order_details
QUALIFY position <= 5
