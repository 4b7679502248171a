SELECT 'concentration' AS section, if(dimension = 'customer', 1, 2)::BIGINT AS position,
       format(
           '- **{} HHI:** {} — {}',
           if(dimension = 'customer', 'Customer Account', 'Product Inventory'),
           round(hhi::DECIMAL(38, 9), 2)::VARCHAR,
           band
       ) AS line
FROM {{concentration_bands}}
UNION ALL
SELECT if(dimension = 'customer', 'accounts', 'products'), position,
       format(
           '| {} | ${:,.2f} | {}% |',
           coalesce(name, ''),
           round(revenue::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE,
           round(revenue_share::DECIMAL(38, 9), 2)::VARCHAR
       )
FROM {{revenue_whales}}
UNION ALL
SELECT 'shipping', position,
       format(
           '| {} | {} | {} | {}% |',
           coalesce(ship_country, ''), total_orders, late_orders,
           round(late_rate::DECIMAL(38, 9), 2)::VARCHAR
       )
FROM {{late_hotspots}}
