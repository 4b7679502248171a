WITH loaded AS (
    SELECT target_table,
           max(value) FILTER (column_name = 'customerID') AS customer_id,
           max(value) FILTER (column_name = 'companyName') AS company_name,
           max(whole) FILTER (column_name = 'orderID') AS order_id,
           max(moment) FILTER (column_name = 'orderDate') AS order_date,
           max(whole) FILTER (column_name = 'productID') AS product_id,
           max(amount) FILTER (column_name = 'unitPrice') AS unit_price,
           max(whole) FILTER (column_name = 'quantity' AND abs(whole::HUGEINT) < 1e12) AS quantity,
           max(amount) FILTER (column_name = 'discount') AS discount
    FROM {{csv_cells}}
    JOIN load_manifest USING (folder)
    GROUP BY target_table, file_name, line_no
), customers AS (
    SELECT customer_id, company_name FROM loaded WHERE target_table = 'customers'
), order_headers AS (
    SELECT order_id, customer_id, order_date FROM loaded WHERE target_table = 'orders'
), order_details AS (
    SELECT * FROM loaded WHERE target_table = 'order_details'
)
SELECT * FROM {{rfm_segments}}
