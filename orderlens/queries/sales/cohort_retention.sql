WITH lines AS (
    SELECT company_name, revenue, date_trunc('month', order_day)::DATE AS month,
           min(month) OVER (PARTITION BY company_name) AS cohort_month
    FROM {{account_lines}}
    WHERE order_day IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT [company_name]) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size,
       count(DISTINCT [company_name]) AS active_accounts,
       100 * active_accounts / cohort_size AS retention,
       sum(revenue)::DOUBLE AS total_revenue
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
