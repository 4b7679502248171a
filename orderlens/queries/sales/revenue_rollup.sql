WITH lines AS (
    SELECT *, year(order_date) AS order_year, month(order_date) AS order_month
    FROM order_headers
    JOIN {{priced_lines}} USING (order_id)
)
SELECT CASE grouping(ship_country, order_year, order_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'total'
       END AS level,
       ship_country, order_year, order_month,
       count(DISTINCT order_id) AS orders,
       (sum(gross) FILTER (revenue IS NOT NULL))::DOUBLE AS gross_revenue,
       sum(revenue)::DOUBLE AS net_revenue
FROM lines
GROUP BY ROLLUP (ship_country, order_year, order_month)
HAVING count(*) > 0
