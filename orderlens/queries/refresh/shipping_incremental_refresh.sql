WITH merged AS (FROM {{order_updates_merge}})
SELECT * FROM (WITH order_headers AS (FROM merged) FROM {{shipping_delays_report}})
