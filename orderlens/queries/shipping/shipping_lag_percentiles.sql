WITH routes AS (
    SELECT ship_country, ship_via, count(*) AS shipments, list(days ORDER BY days) AS lags
    FROM {{shipments}}
    WHERE days IS NOT NULL
    GROUP BY ALL
)
SELECT ship_country, ship_via, shipments,
       lags[(50 * shipments + 99) // 100] AS p50_days,
       lags[(90 * shipments + 99) // 100] AS p90_days,
       lags[(99 * shipments + 99) // 100] AS p99_days,
       lags[shipments] AS max_days
FROM routes
