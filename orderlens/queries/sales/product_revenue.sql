-- Each sold product name's lines and revenue, whether or not the orders are known.
SELECT product_name, count(*) AS line_count, sum(revenue) AS total_revenue
FROM {{priced_lines}}
JOIN products USING (product_id)
GROUP BY product_name
