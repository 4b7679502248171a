SELECT row_number() OVER (ORDER BY avg_days_to_ship DESC NULLS LAST, ship_country) AS position,
       *, format('{:.2f}', avg_days_to_ship) AS label
FROM {{shipping_delays_report}}
QUALIFY position <= 10
