WITH counts AS (SELECT product_id, count(*) AS orders FROM {{basket_items}} GROUP BY ALL)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM {{basket_items}}) / (a.orders * b.orders)
           AS lift
FROM {{product_links}}
JOIN counts a ON a.product_id = product_a
JOIN counts b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 5
