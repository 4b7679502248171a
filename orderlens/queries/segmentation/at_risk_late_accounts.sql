SELECT s.company_name, recency, monetary,
       count(DISTINCT order_id) FILTER (shipped_date IS NOT NULL) AS shipped_orders,
       count(DISTINCT order_id) FILTER (shipped_date > required_date) AS late_orders,
       coalesce(sum(revenue) FILTER (shipped_date > required_date), 0)::DOUBLE AS late_revenue,
       max(shipped_date::DATE) FILTER (shipped_date > required_date) AS last_late_day
FROM {{rfm_segments}} s
JOIN {{account_lines}} l ON l.company_name IS NOT DISTINCT FROM s.company_name
WHERE segment = 'At Risk / Can''t Lose'
GROUP BY ALL
