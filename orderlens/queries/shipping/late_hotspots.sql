SELECT row_number() OVER (ORDER BY late_rate DESC, ship_country) AS position, * EXCLUDE (is_hotspot)
FROM {{country_late_rates}}
WHERE is_hotspot
