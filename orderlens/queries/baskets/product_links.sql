-- Both directions of every pair of products, with the number of orders that they share.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM {{basket_items}} a
JOIN {{basket_items}} b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
