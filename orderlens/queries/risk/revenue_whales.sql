WITH shares (dimension, name, revenue, revenue_share) AS (
    SELECT 'customer', * FROM {{customer_shares}}
    UNION ALL
    SELECT 'product', * FROM {{product_shares}}
)
SELECT dimension, name,
       row_number() OVER (PARTITION BY dimension ORDER BY revenue_share DESC, name) AS position,
       revenue, revenue_share
FROM shares
WHERE round(revenue_share, 11) >= 10
