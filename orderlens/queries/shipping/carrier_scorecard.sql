WITH routes AS (
    SELECT ship_country, ship_via, count(*) AS shipments, avg(days) AS avg_days_to_ship,
           avg(freight)::DOUBLE AS avg_freight, count(*) FILTER (is_late) AS late_shipments,
           100 * late_shipments / shipments AS late_rate
    FROM {{shipments}}
    GROUP BY ship_country, ship_via
)
SELECT *,
       min(late_rate) FILTER (ship_via IS NOT NULL AND shipments >= 30)
           OVER (PARTITION BY ship_country) AS best_late_rate,
       if(late_rate < best_late_rate, 0, (late_rate - best_late_rate) * shipments / 100)
           AS avoidable_late
FROM routes
