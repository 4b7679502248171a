SELECT order_id, update_id, changed_at, is_deleted, customer_id, required_date, shipped_date,
       ship_country, versions
FROM {{winning_updates}}
