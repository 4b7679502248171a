WITH traced AS (
    SELECT coalesce(revenue, 0) AS amount,
           (SELECT count(*) FROM order_headers h WHERE h.order_id = l.order_id) AS headers,
           (SELECT count(*) FROM order_headers h JOIN customers USING (customer_id)
            WHERE h.order_id = l.order_id) AS buyers,
           (SELECT count(*) FROM products p WHERE p.product_id = l.product_id) AS listings
    FROM {{priced_lines}} l
)
SELECT CASE WHEN headers = 0 THEN 'no_order' WHEN buyers = 0 THEN 'no_customer' ELSE 'matched' END
           AS customer_link,
       listings > 0 AS product_known,
       count(*) AS line_count,
       sum(amount)::DOUBLE AS line_revenue,
       sum(amount * buyers)::DOUBLE AS customer_side_revenue,
       sum(amount * listings)::DOUBLE AS product_side_revenue
FROM traced
GROUP BY ALL
