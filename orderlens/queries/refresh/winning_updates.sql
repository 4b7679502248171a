-- The latest update of each order, with the order's number of distinct updates.
SELECT *, count(DISTINCT update_id) OVER (PARTITION BY order_id) AS versions
FROM order_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
