WITH judged AS (
    SELECT 'order_headers' AS table_name,
           CASE
               WHEN order_id IS NULL OR customer_id IS NULL THEN 'missing_key'
               WHEN order_date IS NULL THEN 'missing_order_date'
               WHEN shipped_date::DATE < order_date::DATE THEN 'shipped_before_ordered'
               WHEN required_date::DATE < order_date::DATE THEN 'due_before_ordered'
               ELSE 'valid'
           END AS outcome
    FROM order_headers
    UNION ALL
    SELECT 'order_details',
           CASE
               WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key'
               WHEN unit_price IS NULL OR quantity IS NULL OR discount IS NULL THEN 'missing_amount'
               WHEN unit_price < 0 THEN 'negative_price'
               WHEN discount < 0 OR discount > 1 THEN 'discount_out_of_range'
               ELSE 'valid'
           END
    FROM order_details
), outcomes (table_name, outcome) AS (
    SELECT 'order_headers', unnest(
        ['missing_key', 'missing_order_date', 'shipped_before_ordered', 'due_before_ordered',
         'valid']
    )
    UNION ALL
    SELECT 'order_details', unnest(
        ['missing_key', 'missing_amount', 'negative_price', 'discount_out_of_range', 'valid']
    )
)
SELECT outcomes.table_name, outcomes.outcome, count(judged.outcome) AS row_count
FROM outcomes
LEFT JOIN judged USING (table_name, outcome)
GROUP BY ALL
