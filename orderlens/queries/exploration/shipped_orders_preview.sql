SELECT row_number() OVER (ORDER BY order_id, ship_country, order_date, shipped_date, required_date)
           AS position,
       order_id, ship_country, order_date, shipped_date, required_date
FROM {{shipments}}
QUALIFY position <= 5
