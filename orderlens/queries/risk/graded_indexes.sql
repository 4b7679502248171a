-- The band of each `hhi` in a relation `indexes`, which the caller defines.
SELECT *,
       CASE
           WHEN round(hhi, 9) > 2500 THEN 'HIGH CONCENTRATION'
           WHEN round(hhi, 9) > 1500 THEN 'MODERATE CONCENTRATION'
           ELSE 'HEALTHY DIVERSIFICATION'
       END AS band
FROM indexes
