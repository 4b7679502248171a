SELECT company_name,
       row_number() OVER (PARTITION BY company_name ORDER BY spent DESC, product_name) AS position,
       product_name, total_quantity, spent::DOUBLE AS total_spent, wallet_share
FROM {{account_product_spend}}
WHERE spent IS NOT NULL
QUALIFY position <= 5
