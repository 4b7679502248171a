WITH children (join_key, id) AS (
    SELECT 'customer_id', customer_id FROM order_headers
    UNION ALL SELECT 'order_id', order_id FROM order_details
    UNION ALL SELECT 'product_id', product_id FROM order_details
), parents (join_key, id) AS (
    SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'order_id', order_id FROM order_headers
    UNION ALL SELECT 'product_id', product_id FROM products
), parent_keys AS (
    SELECT join_key, id, count(*) AS copies FROM parents WHERE id IS NOT NULL GROUP BY ALL
), matches AS (
    SELECT *
    FROM (SELECT *, true AS is_child FROM children)
    FULL JOIN parent_keys USING (join_key, id)
)
SELECT join_key,
       count(is_child) AS child_rows,
       count(is_child) FILTER (id IS NULL) AS null_rows,
       count(is_child) FILTER (id IS NOT NULL AND copies IS NULL) AS orphan_rows,
       count(is_child) FILTER (copies > 1) AS multiplied_rows,
       coalesce(sum(copies) FILTER (is_child), 0)::BIGINT AS joined_rows,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
       count(id) FILTER (is_child IS NULL) AS unused_keys
FROM (SELECT unnest(['customer_id', 'order_id', 'product_id']) AS join_key)
LEFT JOIN matches USING (join_key)
GROUP BY join_key
