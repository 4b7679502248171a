WITH results (result, position, subject, headers, measures) AS (
    SELECT 'tables', row_number() OVER (ORDER BY table_name), table_name, ['Rows', 'Columns'],
           [row_count, count(*)]::DOUBLE[]
    FROM {{table_row_counts}}
    JOIN {{column_catalog}} USING (table_name)
    GROUP BY table_name, row_count
    UNION ALL
    SELECT 'top_customers', position, company_name, ['Total Orders', 'Total Spent'],
           [total_orders, total_spent]
    FROM {{top_customers}}
    UNION ALL
    SELECT 'customer_top_products', position, product_name,
           ['Total Quantity Bought', 'Total Spent'], [total_quantity, total_spent]
    FROM {{customer_top_products}}
    UNION ALL
    SELECT 'rfm_top_spenders', position, company_name,
           [
               'Days Since Last Order', 'Total Orders', 'Money Spent ($)',
               'Recency Score', 'Frequency Score', 'Monetary Score'
           ],
           [recency, frequency, monetary, r_score, f_score, m_score]
    FROM {{rfm_top_spenders}}
    UNION ALL
    SELECT 'stored_table_sql', row_number() OVER (ORDER BY category_id), category_id::VARCHAR,
           ['line_count', 'units', 'total_revenue'], [line_count, units, total_revenue]
    FROM {{category_revenue}}
)
SELECT result, position, unnest(headers) AS header, subject, unnest(measures) AS value FROM results
