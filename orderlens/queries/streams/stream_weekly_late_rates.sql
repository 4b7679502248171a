SELECT ship_country, date_trunc('week', ship_day)::DATE AS week_start,
       count(*) AS shipments, count(*) FILTER (is_late) AS late_shipments,
       100 * late_shipments / shipments AS late_rate,
       100 * late_shipments >= 15 * shipments AS is_hotspot
FROM {{shipments}}
GROUP BY ship_country, week_start
