WITH lines AS (
    SELECT company_name, revenue, date_trunc('month', order_day)::DATE AS order_month
    FROM {{account_lines}}
), shares AS (
    SELECT month, sum(revenue) AS spend,
           100 * spend / nullif(sum(spend) OVER (PARTITION BY month), 0) AS share
    FROM (SELECT DISTINCT order_month AS month FROM lines)
    JOIN lines ON order_month BETWEEN month - INTERVAL 11 MONTH AND month
    GROUP BY month, company_name
), indexes AS (
    SELECT month, count(*) AS accounts, sum(spend)::DOUBLE AS total_revenue,
           coalesce(sum(share ** 2), 0) AS hhi, count(*) FILTER (round(share, 11) >= 10) AS whales
    FROM shares
    GROUP BY month
)
SELECT * FROM {{graded_indexes}}
