WITH order_days AS (
    SELECT DISTINCT order_date::DATE AS backlog_day FROM order_headers WHERE order_date IS NOT NULL
), open_rows AS (
    SELECT ship_country, backlog_day, count(*) AS open_orders,
           count(*) FILTER (required_date::DATE < backlog_day) AS overdue_orders
    FROM order_headers
    JOIN order_days
      ON order_date::DATE <= backlog_day
     AND coalesce(shipped_date::DATE, 'infinity') > backlog_day
    GROUP BY ALL
), grid AS (
    SELECT ship_country, unnest((SELECT list(backlog_day) FROM order_days)) AS backlog_day
    FROM (SELECT DISTINCT ship_country FROM order_headers WHERE order_date IS NOT NULL)
)
SELECT grid.*, coalesce(open_orders, 0) AS open_orders,
       coalesce(overdue_orders, 0) AS overdue_orders
FROM grid
LEFT JOIN open_rows
       ON grid.ship_country IS NOT DISTINCT FROM open_rows.ship_country
      AND grid.backlog_day = open_rows.backlog_day
