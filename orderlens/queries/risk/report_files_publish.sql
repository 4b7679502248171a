SELECT 'top_products_revenue.csv' AS file_name, position, nullif(product_name, '') AS entry,
       total_revenue AS value
FROM {{top_products_report}}
UNION ALL
SELECT 'shipping_delays_by_country.csv',
       row_number() OVER (ORDER BY avg_days_to_ship DESC NULLS FIRST, ship_country),
       nullif(ship_country, ''), avg_days_to_ship
FROM {{shipping_delays_report}}
UNION ALL
SELECT 'executive_risk_summary.md',
       row_number() OVER (
           ORDER BY list_position(['concentration', 'accounts', 'products', 'shipping'], section),
                    position
       ),
       line, NULL
FROM {{executive_risk_report}}
