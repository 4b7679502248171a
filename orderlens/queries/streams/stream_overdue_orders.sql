SELECT order_id, customer_id, ship_country, required_date,
       clock::DATE - required_date::DATE AS days_overdue
FROM (SELECT *, (SELECT max(changed_at) FROM order_updates) AS clock FROM {{winning_updates}})
WHERE NOT is_deleted AND shipped_date IS NULL AND required_date < clock
