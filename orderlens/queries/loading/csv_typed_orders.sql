SELECT file_name, line_no,
       max(whole) FILTER (column_name = 'orderID') AS order_id,
       max(value) FILTER (column_name = 'customerID') AS customer_id,
       max(moment::DATE) FILTER (column_name = 'orderDate') AS order_date,
       max(moment) FILTER (column_name = 'requiredDate') AS required_date,
       max(moment) FILTER (column_name = 'shippedDate') AS shipped_date,
       max(value) FILTER (column_name = 'shipCountry') AS ship_country,
       count(value) FILTER (
           column_name = 'orderID' AND whole IS NULL
           OR column_name IN ('orderDate', 'requiredDate', 'shippedDate') AND moment IS NULL
       ) AS unreadable_fields
FROM {{csv_cells}}
WHERE folder = 'inbox/orders'
GROUP BY file_name, line_no
