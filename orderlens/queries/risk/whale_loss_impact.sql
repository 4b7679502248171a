WITH lines AS (
    SELECT *, sum(revenue) OVER (PARTITION BY category_id) AS category_total,
           count(DISTINCT [company_name]) OVER (PARTITION BY category_id, product_id) AS buyers
    FROM {{account_product_lines}}
)
SELECT company_name, category_id, sum(lines.revenue)::DOUBLE AS lost_revenue,
       category_total::DOUBLE AS category_revenue,
       100 * lost_revenue / nullif(category_revenue, 0) AS lost_share,
       count(DISTINCT product_id) FILTER (buyers = 1) AS sole_buyer_products
FROM lines
JOIN {{revenue_whales}} ON dimension = 'customer' AND name IS NOT DISTINCT FROM company_name
GROUP BY company_name, category_id, category_total
