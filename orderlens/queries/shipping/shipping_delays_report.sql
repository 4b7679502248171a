-- The mean is rounded in whole numbers, because a double could miss an exact half.
SELECT ship_country, count(order_id) AS total_orders,
       sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100
           AS avg_days_to_ship,
       count(*) FILTER (is_late) AS late_shipments
FROM {{shipments}}
GROUP BY ship_country
