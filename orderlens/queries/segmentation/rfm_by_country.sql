WITH measures AS (
    SELECT ship_country AS scope, company_name,
           (SELECT max(order_date)::DATE FROM order_headers) - max(order_day) AS recency,
           count(DISTINCT order_id) AS frequency,
           sum(revenue) AS spend
    FROM {{account_lines}}
    GROUP BY ship_country, company_name
)
SELECT scope AS ship_country, * EXCLUDE (scope) REPLACE (monetary::DOUBLE AS monetary)
FROM {{scored_measures}}
