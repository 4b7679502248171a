SELECT own.position, own.product_name, own.total_revenue::DOUBLE AS total_revenue,
       (own.total_revenue - following.total_revenue)::DOUBLE AS gap_to_next
FROM {{product_ranking}} own
LEFT JOIN {{product_ranking}} following ON following.position = own.position + 1
WHERE own.position <= 10
