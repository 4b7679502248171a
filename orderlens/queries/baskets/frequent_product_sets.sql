WITH RECURSIVE occurrences (order_id, products) AS (
    SELECT order_id, [product_id] FROM {{basket_items}}
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences
    JOIN {{basket_items}} USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 20
)
SELECT array_to_string(products, ',') AS product_ids, len(products) AS set_size, count(*) AS orders
FROM occurrences
WHERE len(products) > 1
GROUP BY products
