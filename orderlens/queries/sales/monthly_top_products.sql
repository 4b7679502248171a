WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, product_name, sum(revenue) AS revenue
    FROM order_headers
    JOIN {{priced_lines}} USING (order_id)
    JOIN products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_name) AS position
    FROM monthly
    WHERE revenue IS NOT NULL
)
SELECT own.month, own.position, own.product_name, own.revenue::DOUBLE AS total_revenue,
       earlier.position AS previous_position
FROM ranked own
LEFT JOIN ranked earlier
       ON earlier.month = own.month - INTERVAL 1 MONTH
      AND earlier.product_name IS NOT DISTINCT FROM own.product_name
WHERE own.position <= 10
