-- Every order line with its exact amounts before and after discount.
SELECT order_id, product_id, quantity, discount,
       unit_price::DECIMAL(20, 4) * quantity AS gross,
       unit_price::DECIMAL(20, 4) * quantity * (1 - discount) AS revenue
FROM order_details
