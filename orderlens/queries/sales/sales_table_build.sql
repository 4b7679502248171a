SELECT order_id, product_id, quantity, revenue::DOUBLE AS revenue, customer_id, order_date,
       shipped_date, ship_country, company_name, product_name, category_id
FROM {{priced_lines}}
LEFT JOIN (
    SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, shipped_date, ship_country
    FROM order_headers
    ORDER BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT customer_id, min(company_name) AS company_name FROM customers GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) product_id, product_name, category_id FROM products ORDER BY ALL
) USING (product_id)
