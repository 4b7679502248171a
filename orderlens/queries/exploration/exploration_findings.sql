WITH named_products AS (
    SELECT *, total_revenue - lead(total_revenue) OVER best_first AS gap
    FROM {{product_revenue}}
    WHERE product_name IS NOT NULL
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_name)
), candidates (finding, subject, measure, value) AS (
    SELECT 'top_product', product_name, total_revenue, total_revenue::DOUBLE FROM named_products
    UNION ALL
    SELECT 'top_product_lead', product_name, total_revenue, gap FROM named_products
    WHERE gap IS NOT NULL
    UNION ALL
    SELECT 'top_account', company_name, total_spent, total_spent FROM {{leading_account}}
    UNION ALL
    SELECT 'top_account_orders', company_name, total_spent, total_orders FROM {{leading_account}}
    UNION ALL
    SELECT 'top_account_product', product_name, spent, wallet_share
    FROM {{account_product_spend}} SEMI JOIN {{leading_account}} USING (company_name)
    UNION ALL
    SELECT 'slowest_country', ship_country, avg_days_to_ship, avg_days_to_ship
    FROM {{shipping_delays_report}}
    UNION ALL
    SELECT 'most_late_country', ship_country, late_shipments, late_shipments
    FROM {{shipping_delays_report}}
)
SELECT finding, subject, value
FROM candidates
WHERE subject IS NOT NULL AND measure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY measure DESC, subject) = 1
