WITH baskets AS (
    SELECT product_id, sum(revenue) AS own, sum(own) OVER (PARTITION BY order_id) AS whole_order,
           sum(own) OVER () AS all_orders
    FROM {{priced_lines}}
    WHERE order_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT product_id, count(*) AS orders, sum(own)::DOUBLE AS own_revenue,
       sum(whole_order)::DOUBLE AS exposed_revenue,
       100 * exposed_revenue / nullif(all_orders, 0) AS exposed_share
FROM baskets
WHERE product_id IS NOT NULL
GROUP BY product_id, all_orders
