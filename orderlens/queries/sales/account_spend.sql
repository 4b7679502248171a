-- Each account's distinct orders and its spend, exact and in cents.
SELECT company_name, count(DISTINCT order_id) AS total_orders,
       sum(revenue) AS total_spent, round(sum(revenue), 2) AS monetary
FROM {{account_lines}}
GROUP BY company_name
