SELECT ship_country, total_orders, late_shipments AS late_orders,
       100 * late_orders / nullif(total_orders, 0) AS late_rate,
       total_orders > 0 AND 100 * late_orders >= 15 * total_orders AS is_hotspot
FROM {{shipping_delays_report}}
