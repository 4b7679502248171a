SELECT row_number() OVER (ORDER BY late_shipments DESC, ship_country) AS position, *
FROM {{shipping_delays_report}}
QUALIFY position <= 10
