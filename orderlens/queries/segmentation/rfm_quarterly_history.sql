WITH quarters AS (
    SELECT (date_trunc('quarter', order_date) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
           max(order_date)::DATE AS anchor
    FROM order_headers
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), measures AS (
    SELECT quarter_end AS scope, company_name, anchor - max(order_day) AS recency,
           count(DISTINCT order_id) AS frequency, sum(revenue) AS spend
    FROM {{account_lines}}
    JOIN quarters ON order_day <= quarter_end
    GROUP BY quarter_end, anchor, company_name
)
SELECT scope AS quarter_end, * EXCLUDE (scope) REPLACE (monetary::DOUBLE AS monetary)
FROM {{scored_measures}}
