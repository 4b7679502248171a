SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_details', count(*) FROM order_details
UNION ALL SELECT 'products', count(*) FROM products
