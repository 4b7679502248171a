-- What each account spent on each product name, and which share of its whole spend that is.
SELECT company_name, product_name, sum(quantity)::BIGINT AS total_quantity, sum(revenue) AS spent,
       100 * spent / nullif(sum(spent) OVER (PARTITION BY company_name), 0) AS wallet_share
FROM {{account_product_lines}}
GROUP BY company_name, product_name
