WITH shares AS (
    SELECT ship_country, sum(revenue) AS spend,
           100 * spend / nullif(sum(spend) OVER (PARTITION BY ship_country), 0) AS share
    FROM {{account_lines}}
    GROUP BY ship_country, company_name
), indexes AS (
    SELECT ship_country, count(*) AS accounts, sum(spend)::DOUBLE AS total_revenue,
           coalesce(sum(share ** 2), 0) AS hhi
    FROM shares
    GROUP BY ship_country
)
SELECT markets.*, late_rate, coalesce(is_hotspot, false) AS is_hotspot
FROM {{graded_indexes}} markets
LEFT JOIN {{country_late_rates}} rates
       ON markets.ship_country IS NOT DISTINCT FROM rates.ship_country
