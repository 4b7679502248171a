WITH indexes (dimension, hhi) AS (
    SELECT 'customer', coalesce(sum(revenue_share ** 2), 0) FROM {{customer_shares}}
    UNION ALL
    SELECT 'product', coalesce(sum(revenue_share ** 2), 0) FROM {{product_shares}}
)
SELECT * FROM {{graded_indexes}}
