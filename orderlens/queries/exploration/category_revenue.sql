SELECT category_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DOUBLE AS total_revenue
FROM {{priced_lines}}
JOIN products USING (product_id)
GROUP BY category_id
