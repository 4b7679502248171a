-- Every shipped order row with its days to ship and whether it missed its deadline.
SELECT *, shipped_date::DATE AS ship_day, shipped_date::DATE - order_date::DATE AS days,
       coalesce(shipped_date > required_date, false) AS is_late
FROM order_headers
WHERE shipped_date IS NOT NULL
