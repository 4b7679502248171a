-- Each account's recency, frequency and exact spend.
SELECT company_name,
       (SELECT max(order_date)::DATE FROM order_headers) - max(order_day) AS recency,
       count(DISTINCT order_id) AS frequency,
       sum(revenue) AS spend
FROM {{account_lines}}
GROUP BY company_name
