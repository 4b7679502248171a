-- The plain join of customers, orders and lines: unmatched rows drop out, repeats multiply.
SELECT c.company_name, h.*, h.order_date::DATE AS order_day, l.product_id, l.quantity, l.revenue
FROM customers c
JOIN order_headers h USING (customer_id)
JOIN {{priced_lines}} l USING (order_id)
