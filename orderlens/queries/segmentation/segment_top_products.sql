WITH spend AS (
    SELECT segment, product_name, sum(revenue) AS revenue,
           count(DISTINCT [l.company_name]) AS buyers
    FROM {{account_product_lines}} l
    JOIN {{account_segments}} s ON l.company_name IS NOT DISTINCT FROM s.company_name
    GROUP BY ALL
)
SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_name) AS position,
       product_name, revenue::DOUBLE AS total_revenue, buyers,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY segment), 0) AS segment_share
FROM spend
WHERE revenue IS NOT NULL
QUALIFY position <= 10
