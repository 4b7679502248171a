SELECT * FROM order_headers ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, is_deleted, versions)
FROM {{winning_updates}}
WHERE NOT is_deleted
