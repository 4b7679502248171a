WITH earlier_headers AS (
    SELECT *
    FROM order_headers
    WHERE order_date::DATE <= (SELECT max(order_date)::DATE - 90 FROM order_headers)
), earlier AS (
    WITH order_headers AS (FROM earlier_headers) FROM {{account_segments}}
)
SELECT coalesce(earlier.segment, 'Absent') AS from_segment, latest.segment AS to_segment,
       count(*) AS accounts, sum(latest.monetary)::DOUBLE AS current_spend
FROM {{account_segments}} latest
LEFT JOIN earlier ON latest.company_name IS NOT DISTINCT FROM earlier.company_name
GROUP BY ALL
