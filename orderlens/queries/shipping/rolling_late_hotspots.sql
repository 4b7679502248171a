WITH periods AS (
    SELECT DISTINCT ship_country, ship_day,
           count(*) OVER recent AS shipments,
           count(*) FILTER (is_late) OVER recent AS late_shipments
    FROM {{shipments}}
    WINDOW recent AS (PARTITION BY ship_country ORDER BY ship_day RANGE INTERVAL 27 DAYS PRECEDING)
)
SELECT *, 100 * late_shipments / shipments AS late_rate,
       100 * late_shipments >= 15 * shipments AS is_hotspot,
       is_hotspot
           AND NOT lag(is_hotspot, 1, false) OVER (PARTITION BY ship_country ORDER BY ship_day)
           AS is_new_hotspot
FROM periods
