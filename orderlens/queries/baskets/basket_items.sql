-- One row per order and product in it.
SELECT DISTINCT order_id, product_id
FROM order_details
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
