WITH shares AS (
    SELECT *, 100 * spent / sum(spent) OVER (PARTITION BY product_name) AS share
    FROM {{account_product_spend}}
    WHERE spent > 0
)
SELECT product_name, count(*) AS buyers, sum(spent)::DOUBLE AS total_revenue,
       first(company_name ORDER BY spent DESC, company_name) AS top_buyer,
       max(share) AS top_buyer_share, sum(share ** 2) AS hhi
FROM shares
GROUP BY product_name
