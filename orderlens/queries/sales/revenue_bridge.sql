WITH spend AS (
    SELECT latest, company_name,
           latest - (365 * ((latest - order_day) // 365))::INT AS period_end,
           coalesce(revenue, 0) AS revenue
    FROM (
        SELECT *, (SELECT max(order_date)::DATE FROM order_headers) AS latest FROM {{account_lines}}
    )
    WHERE order_day IS NOT NULL
), periods AS (
    SELECT latest, company_name, period_end, sum(revenue) AS revenue FROM spend GROUP BY ALL
), accounts AS (
    SELECT coalesce(later.period_end, earlier.period_end + 365) AS period_end,
           earlier.revenue AS opening, later.revenue AS closing
    FROM periods later
    FULL JOIN (SELECT * FROM periods WHERE periods.period_end < periods.latest) earlier
           ON later.period_end = earlier.period_end + 365
          AND later.company_name IS NOT DISTINCT FROM earlier.company_name
)
SELECT period_end - 364 AS period_start, period_end,
       period_end - 364 >= (SELECT min(order_date)::DATE FROM order_headers) AS is_complete,
       period_end - 729 >= (SELECT min(order_date)::DATE FROM order_headers) AS is_comparable,
       coalesce(sum(opening), 0)::DOUBLE AS opening_revenue,
       sum(if(opening IS NULL, closing, 0))::DOUBLE AS won,
       sum(greatest(closing - opening, 0))::DOUBLE AS grown,
       sum(least(closing - opening, 0))::DOUBLE AS shrunk,
       sum(if(closing IS NULL, -opening, 0))::DOUBLE AS lost,
       coalesce(sum(closing), 0)::DOUBLE AS closing_revenue
FROM accounts
GROUP BY period_end
